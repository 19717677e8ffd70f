WITH {{layers}},
demand AS (
    SELECT ProductID, ReorderPoint, OrderDate, sum(OrderQty) AS units
    FROM sales
    WHERE product_found AND OrderDate IS NOT NULL AND OrderQty > 0
    GROUP BY ALL
),
periods AS (
    SELECT *, sum(units) OVER (PARTITION BY ProductID)::bigint AS total_units,
        sum(units) OVER (
            PARTITION BY ProductID ORDER BY OrderDate RANGE INTERVAL 27 DAYS PRECEDING
        )::bigint AS peak_units
    FROM demand
)
SELECT ProductID, total_units, peak_units, OrderDate AS peak_end, ReorderPoint,
    if(ReorderPoint IS NULL, NULL, greatest(peak_units - ReorderPoint, 0)) AS shortfall
FROM periods
QUALIFY row_number() OVER (PARTITION BY ProductID ORDER BY peak_units DESC, OrderDate) = 1
