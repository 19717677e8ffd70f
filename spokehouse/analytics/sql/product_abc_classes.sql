WITH {{layers}},
sold AS (
    SELECT ProductID, sum(TotalLineExtendedPrice)::decimal(28,4) AS Revenue
    FROM published_orders
    WHERE ProductID IS NOT NULL
    GROUP BY ProductID
    HAVING Revenue > 0
),
running AS (
    SELECT *, row_number() OVER best_first AS revenue_rank,
        sum(Revenue) OVER best_first AS so_far, sum(Revenue) OVER () AS total
    FROM sold
    WINDOW best_first AS (ORDER BY Revenue DESC, ProductID)
)
SELECT ProductID, Revenue, revenue_rank, so_far / total AS cumulative_share,
    CASE
        WHEN (so_far - Revenue) * 100 < total * 80 THEN 'A'
        WHEN (so_far - Revenue) * 100 < total * 95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM running
