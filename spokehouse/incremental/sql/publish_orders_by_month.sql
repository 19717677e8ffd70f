WITH {{layers}}
SELECT year(OrderDate)::int AS OrderYear, month(OrderDate)::int AS OrderMonth,
    count(*) AS line_count, count(DISTINCT SalesOrderID) AS order_count,
    min(OrderDate) AS first_date, max(OrderDate) AS last_date,
    coalesce(sum(TotalLineExtendedPrice), 0)::decimal(28,4) AS Revenue
FROM published_orders
GROUP BY ALL
