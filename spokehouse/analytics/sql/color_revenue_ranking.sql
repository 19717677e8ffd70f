WITH {{layers}},
colors AS (
    SELECT OrderYear, Color, count(*) AS line_count,
        sum(TotalLineExtendedPrice)::decimal(28,4) AS Revenue,
        sum(sum(TotalLineExtendedPrice)) OVER (PARTITION BY OrderYear) AS year_total
    FROM sales
    GROUP BY OrderYear, Color
)
SELECT OrderYear, (row_number() OVER best_first)::int AS revenue_rank, Color, line_count, Revenue,
    if(year_total > 0, Revenue::double / year_total::double, NULL) AS revenue_share,
    (Revenue - lead(Revenue) OVER best_first)::decimal(28,4) AS lead_over_next
FROM colors
WINDOW best_first AS (PARTITION BY OrderYear ORDER BY Revenue DESC NULLS LAST, Color NULLS FIRST)
