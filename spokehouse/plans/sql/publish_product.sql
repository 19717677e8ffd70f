WITH {{layers}}
SELECT * FROM published_products
