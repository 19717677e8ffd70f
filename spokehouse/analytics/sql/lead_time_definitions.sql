WITH {{layers}},
spans AS (
    SELECT OrderDate, ShipDate,
        [d FOR d IN generate_series(OrderDate, ShipDate, INTERVAL 1 DAY) IF isodow(d) <= 5] AS days
    FROM (SELECT DISTINCT OrderDate, ShipDate FROM headers)
),
counts AS (
    SELECT OrderDate, ShipDate, len(days) AS both_ends,
        len([d FOR d IN days IF d < ShipDate]) AS from_order,
        len([d FOR d IN days IF d > OrderDate]) AS to_ship
    FROM spans
)
SELECT ProductCategoryName, count(*) AS line_count, avg(from_order) AS avg_from_order,
    avg(to_ship) AS avg_to_ship, avg(both_ends) AS avg_both_ends,
    avg(greatest(ShipDate - OrderDate, 0)) AS avg_calendar
FROM sales JOIN counts USING (OrderDate, ShipDate)
GROUP BY ProductCategoryName
