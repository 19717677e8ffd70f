WITH {{csv_layers}},
measured (table_name, row_count, revenue) AS (
    SELECT 'raw_products', count(*), NULL::decimal(38,4) FROM raw_products
    UNION ALL SELECT 'raw_sales_order_header', count(*), NULL FROM raw_sales_order_header
    UNION ALL SELECT 'raw_sales_order_detail', count(*), NULL FROM raw_sales_order_detail
    UNION ALL SELECT 'store_products', count(*), NULL FROM stored_products
    UNION ALL SELECT 'store_sales_order_header', count(*), NULL FROM headers
    UNION ALL SELECT 'store_sales_order_detail', count(*), NULL FROM lines
    UNION ALL SELECT 'publish_product', count(*), NULL FROM published_products
    UNION ALL SELECT 'publish_orders', count(*), sum(TotalLineExtendedPrice) FROM published_orders
    UNION ALL SELECT 'analysis_top_color_by_year', count(*), sum(Revenue) FROM top_colors
    UNION ALL SELECT 'analysis_avg_leadtime_by_category', count(*), NULL
        FROM (SELECT DISTINCT ProductCategoryName FROM sales)
)
SELECT table_name, if(regexp_matches(table_name, '^(raw|store)_'), landed, published) AS written,
    if(written, row_count, NULL) AS row_count,
    if(written, revenue, NULL)::decimal(28,4) AS revenue
FROM (
    SELECT *, (SELECT landed FROM progress) AS landed, (SELECT published FROM progress) AS published
    FROM measured
)
