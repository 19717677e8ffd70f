WITH {{layers}},
buyers AS (
    SELECT CustomerID, (max(max(OrderDate)) OVER () - max(OrderDate))::int AS recency_days,
        count(DISTINCT SalesOrderID) AS order_count,
        coalesce(sum(TotalLineExtendedPrice), 0)::decimal(28,4) AS Revenue
    FROM published_orders
    WHERE CustomerID IS NOT NULL AND OrderDate IS NOT NULL
    GROUP BY CustomerID
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::int
        AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::int AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY Revenue) - 1) // count(*) OVER ())::int AS revenue_score
FROM buyers
