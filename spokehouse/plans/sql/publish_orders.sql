WITH {{layers}}
SELECT * FROM published_orders
