-- A load's key violations, and the rows that it would put into each served table.
SELECT table_name, row_count, (SELECT sum(violations) FROM key_checks)::bigint AS violations
FROM (
    SELECT table_name, row_count FROM key_checks WHERE check_type = 'primary'
    UNION ALL SELECT 'publish_product', count(*) FROM published_products
    UNION ALL SELECT 'publish_orders', count(*) FROM published_orders
)
