WITH {{layers}}, {{feeds}},
both_sides AS (
    SELECT false AS is_after, * FROM published_orders
    UNION ALL
    SELECT true, {{published_line}} FROM lines l JOIN merged_headers h USING (SalesOrderID)
)
SELECT year(OrderDate)::int AS OrderYear, month(OrderDate)::int AS OrderMonth,
    bool_or(EXISTS (FROM header_changes c WHERE c.SalesOrderID = b.SalesOrderID)) AS rewritten,
    count(*) FILTER (NOT is_after) AS lines_before,
    count(*) FILTER (is_after) AS lines_after,
    coalesce(sum(TotalLineExtendedPrice) FILTER (is_after), 0)::decimal(28,4) AS revenue_after
FROM both_sides b
GROUP BY OrderYear, OrderMonth
