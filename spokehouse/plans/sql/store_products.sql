WITH {{layers}}
SELECT * FROM stored_products
