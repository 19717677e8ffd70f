-- The typed change feeds, and the order tables after them. Needs the layers.
product_changes AS (SELECT DISTINCT {{typed products}}, update_id, changed_at FROM product_updates),
header_deliveries AS (
    SELECT {{typed sales_order_header}}, update_id, changed_at, received_at, change_type
    FROM header_updates
),
header_changes AS (SELECT DISTINCT * FROM header_deliveries),
line_changes AS (
    SELECT DISTINCT {{typed sales_order_detail}}, update_id, changed_at, received_at, change_type
    FROM detail_updates
),
header_upserts AS (
    FROM header_changes
    WHERE SalesOrderID IS NOT NULL
    QUALIFY change_type <> 'delete' AND 1 =
        row_number() OVER (PARTITION BY SalesOrderID ORDER BY changed_at DESC, update_id DESC)
),
line_upserts AS (
    FROM line_changes
    WHERE SalesOrderDetailID IS NOT NULL
    QUALIFY change_type <> 'delete' AND 1 =
        row_number() OVER (PARTITION BY SalesOrderDetailID ORDER BY changed_at DESC, update_id DESC)
),
merged_headers AS (
    SELECT *, NULL::bigint AS update_id FROM headers ANTI JOIN header_changes USING (SalesOrderID)
    UNION ALL
    SELECT * EXCLUDE (changed_at, received_at, change_type) FROM header_upserts
),
merged_lines AS (
    SELECT * FROM lines ANTI JOIN line_changes USING (SalesOrderDetailID)
    UNION ALL
    SELECT * EXCLUDE (update_id, changed_at, received_at, change_type) FROM line_upserts
),
merged_orders AS (
    SELECT {{published_line}} FROM merged_lines l JOIN merged_headers h USING (SalesOrderID)
)
