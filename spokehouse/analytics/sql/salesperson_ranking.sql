WITH {{layers}},
years AS (SELECT OrderYear, sum(TotalLineExtendedPrice) AS total FROM sales GROUP BY OrderYear),
people AS (
    SELECT OrderYear, SalesPersonID, count(DISTINCT SalesOrderID) AS order_count,
        count(DISTINCT CustomerID) AS customer_count,
        coalesce(sum(TotalLineExtendedPrice), 0)::decimal(28,4) AS Revenue
    FROM sales
    WHERE SalesPersonID IS NOT NULL
    GROUP BY OrderYear, SalesPersonID
)
SELECT p.*, rank() OVER (PARTITION BY p.OrderYear ORDER BY Revenue DESC)::int AS revenue_rank,
    if(total > 0, Revenue / total, NULL) AS revenue_share
FROM people p JOIN years y ON p.OrderYear IS NOT DISTINCT FROM y.OrderYear
