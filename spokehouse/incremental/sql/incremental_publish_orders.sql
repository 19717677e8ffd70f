WITH {{layers}}, {{feeds}}
SELECT * FROM merged_orders
