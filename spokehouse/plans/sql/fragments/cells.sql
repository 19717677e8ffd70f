-- Every source value beside its typed reading, as text.
paired_rows (dataset, source, typed, record_key) AS (
    SELECT 'products', to_json(raw), to_json(t), raw.ProductID
    FROM (SELECT r AS raw, {{typed products}} FROM products r) t
    UNION ALL
    SELECT 'sales_order_header', to_json(raw), to_json(t), raw.SalesOrderID
    FROM (SELECT r AS raw, {{typed sales_order_header}} FROM sales_order_header r) t
    UNION ALL
    SELECT 'sales_order_detail', to_json(raw), to_json(t), raw.SalesOrderDetailID
    FROM (SELECT r AS raw, {{typed sales_order_detail}} FROM sales_order_detail r) t
),
columns AS (
    SELECT 'products' AS dataset, column_name, column_type
    FROM (DESCRIBE SELECT {{typed products}} FROM products)
    UNION ALL
    SELECT 'sales_order_header', column_name, column_type
    FROM (DESCRIBE SELECT {{typed sales_order_header}} FROM sales_order_header)
    UNION ALL
    SELECT 'sales_order_detail', column_name, column_type
    FROM (DESCRIBE SELECT {{typed sales_order_detail}} FROM sales_order_detail)
),
cells AS (
    SELECT dataset, column_name, column_type, record_key, source IS NOT NULL AS is_row,
        source ->> column_name AS raw_value, typed ->> column_name AS typed_value
    FROM columns LEFT JOIN paired_rows USING (dataset)
)
