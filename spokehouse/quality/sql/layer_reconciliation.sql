WITH {{layers}},
surplus_headers AS (FROM headers QUALIFY row_number() OVER (PARTITION BY SalesOrderID) > 1),
counted (measure, value) AS (
    SELECT 'stored', {{line_price}} FROM lines
    UNION ALL
    SELECT 'dropped', {{line_price}} FROM lines ANTI JOIN headers USING (SalesOrderID)
    UNION ALL
    SELECT 'multiplied', {{line_price}} FROM lines JOIN surplus_headers USING (SalesOrderID)
    UNION ALL
    SELECT 'published', TotalLineExtendedPrice FROM sales
    UNION ALL
    SELECT 'published_without_product', TotalLineExtendedPrice FROM sales WHERE NOT product_found
    UNION ALL
    SELECT 'published_without_year', TotalLineExtendedPrice FROM sales WHERE OrderDate IS NULL
)
SELECT m.measure, count(c.measure) AS line_count, count(c.measure) - count(value) AS unpriced_count,
    coalesce(sum(value), 0)::decimal(28,4) AS Revenue
FROM unnest([
    'stored', 'dropped', 'multiplied', 'published', 'published_without_product',
    'published_without_year'
]) m(measure)
LEFT JOIN counted c ON m.measure = c.measure
GROUP BY m.measure
