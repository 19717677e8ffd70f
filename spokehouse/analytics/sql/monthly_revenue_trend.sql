WITH {{layers}},
monthly AS (
    SELECT ProductCategoryName, date_trunc('month', OrderDate)::date AS order_month,
        coalesce(sum(TotalLineExtendedPrice), 0)::decimal(28,4) AS Revenue
    FROM sales
    WHERE OrderDate IS NOT NULL
    GROUP BY ALL
)
SELECT m.*,
    sum(m.Revenue) OVER (
        PARTITION BY m.ProductCategoryName, year(m.order_month) ORDER BY m.order_month
    )::decimal(28,4) AS revenue_ytd,
    p.Revenue AS revenue_prior_year,
    if(p.Revenue > 0, (m.Revenue - p.Revenue) / p.Revenue, NULL) AS growth
FROM monthly m LEFT JOIN monthly p
    ON m.ProductCategoryName IS NOT DISTINCT FROM p.ProductCategoryName
    AND m.order_month = p.order_month + INTERVAL 12 MONTHS
