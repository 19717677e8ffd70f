-- The control totals of every layer once the changes received in `months` are applied.
product_news AS (
    SELECT {{typed products}}, changed_at, update_id
    FROM product_updates WHERE date_trunc('month', received_at) IN (FROM months)
),
header_news AS (FROM header_changes WHERE date_trunc('month', received_at) IN (FROM months)),
line_news AS (FROM line_changes WHERE date_trunc('month', received_at) IN (FROM months)),
stored_products AS (
    FROM loaded_products ANTI JOIN product_news USING (ProductID)
    UNION ALL
    SELECT * EXCLUDE (changed_at, update_id) FROM product_news WHERE ProductID IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ProductID ORDER BY changed_at DESC, update_id DESC) = 1
),
headers AS (
    FROM loaded_headers ANTI JOIN header_news USING (SalesOrderID)
    UNION ALL
    SELECT * EXCLUDE (changed_at, update_id, received_at, change_type)
    FROM header_news WHERE SalesOrderID IS NOT NULL
    QUALIFY change_type <> 'delete' AND 1 =
        row_number() OVER (PARTITION BY SalesOrderID ORDER BY changed_at DESC, update_id DESC)
),
lines AS (
    FROM loaded_lines ANTI JOIN line_news USING (SalesOrderDetailID)
    UNION ALL
    SELECT * EXCLUDE (changed_at, update_id, received_at, change_type)
    FROM line_news WHERE SalesOrderDetailID IS NOT NULL
    QUALIFY change_type <> 'delete' AND 1 =
        row_number() OVER (PARTITION BY SalesOrderDetailID ORDER BY changed_at DESC, update_id DESC)
),
{{layers_over_store}}
SELECT 'store_products' AS table_name, count(*) AS row_count,
    sum(ListPrice)::decimal(38,4) AS amount, NULL::double AS lead_days
FROM stored_products
UNION ALL SELECT 'store_sales_order_header', count(*), sum(Freight), NULL FROM headers
UNION ALL SELECT 'store_sales_order_detail', count(*), sum(UnitPrice), NULL FROM lines
UNION ALL SELECT 'publish_product', count(*), sum(ListPrice), NULL FROM published_products
UNION ALL SELECT 'publish_orders', count(*), sum(TotalLineExtendedPrice), sum(LeadTimeInBusinessDays)
    FROM published_orders
UNION ALL SELECT 'analysis_top_color_by_year', count(*), sum(Revenue), NULL FROM top_colors
UNION ALL SELECT 'analysis_avg_leadtime_by_category', count(*), NULL, sum(days)
    FROM (SELECT avg(LeadTimeInBusinessDays) AS days FROM sales GROUP BY ProductCategoryName)
