WITH {{layers}}, {{feeds}},
statements AS (
    SELECT is_after, year(OrderDate)::int AS OrderYear, Color,
        sum(TotalLineExtendedPrice)::decimal(28,4) AS Revenue
    FROM (
        SELECT false AS is_after, * FROM published_orders UNION ALL SELECT true, * FROM merged_orders
    ) LEFT JOIN published_products USING (ProductID)
    GROUP BY ALL
),
ranked AS (
    SELECT *, 1 = row_number() OVER (
        PARTITION BY is_after, OrderYear ORDER BY Revenue DESC, Color NULLS FIRST
    ) AS is_top
    FROM statements
)
SELECT OrderYear, Color,
    max(Revenue) FILTER (NOT is_after) AS revenue_before,
    max(Revenue) FILTER (is_after) AS revenue_after,
    (coalesce(revenue_after, 0) - coalesce(revenue_before, 0))::decimal(28,4) AS revenue_change,
    bool_or(is_top AND NOT is_after) AS top_before,
    bool_or(is_top AND is_after) AS top_after
FROM ranked
GROUP BY OrderYear, Color
