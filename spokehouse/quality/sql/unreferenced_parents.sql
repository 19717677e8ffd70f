WITH {{layers}}
SELECT dataset, key_value, count(*) AS row_count
FROM (
    SELECT 'sales_order_header' AS dataset, SalesOrderID AS key_value
    FROM headers ANTI JOIN lines USING (SalesOrderID)
    UNION ALL
    SELECT 'products', ProductID FROM typed_products ANTI JOIN lines USING (ProductID)
)
WHERE key_value IS NOT NULL
GROUP BY dataset, key_value
