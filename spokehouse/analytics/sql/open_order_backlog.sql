WITH {{layers}},
spans AS (
    SELECT min(OrderDate) AS placed,
        if(max(ShipDate) IS NULL, NULL, greatest(placed, max(ShipDate))) AS closed
    FROM headers
    WHERE SalesOrderID IS NOT NULL
    GROUP BY SalesOrderID
    HAVING placed IS NOT NULL
),
calendar AS (
    SELECT unnest(generate_series(min(placed), max(placed), INTERVAL 1 DAY))::date AS calendar_date
    FROM spans
)
SELECT calendar_date, coalesce(p.n, 0) AS placed_orders, coalesce(c.n, 0) AS closed_orders,
    sum(placed_orders - closed_orders) OVER (ORDER BY calendar_date)::bigint AS open_orders
FROM calendar
LEFT JOIN (SELECT placed, count(*) AS n FROM spans GROUP BY placed) p ON placed = calendar_date
LEFT JOIN (SELECT closed, count(*) AS n FROM spans GROUP BY closed) c ON closed = calendar_date
