WITH {{layers}}
SELECT *
FROM (
    SELECT 'products' AS dataset, ProductID AS key_value, count(*) AS row_count,
        count(DISTINCT p) AS variant_count
    FROM typed_products p GROUP BY ProductID
    UNION ALL
    SELECT 'sales_order_header', SalesOrderID, count(*), count(DISTINCT h)
    FROM headers h GROUP BY SalesOrderID
    UNION ALL
    SELECT 'sales_order_detail', SalesOrderDetailID, count(*), count(DISTINCT l)
    FROM lines l GROUP BY SalesOrderDetailID
)
WHERE row_count > 1
