WITH {{layers}},
verdicts AS (
    SELECT SalesOrderID, unnest([
        {'expectation': 'quantity_positive', 'holds': OrderQty > 0},
        ('price_positive', UnitPrice > 0),
        ('discount_within_price', CASE WHEN UnitPrice IS NOT NULL
            THEN UnitPriceDiscount >= 0 AND UnitPriceDiscount <= UnitPrice END),
        ('ship_not_before_order', ShipDate >= OrderDate),
        ('freight_not_negative', TotalOrderFreight >= 0),
        ('order_date_present', OrderDate IS NOT NULL)
    ], recursive := true)
    FROM (SELECT 1) LEFT JOIN published_orders ON true
)
SELECT expectation,
    count(SalesOrderID) FILTER (holds) AS passed_rows,
    count(SalesOrderID) FILTER (NOT holds) AS failed_rows,
    count(SalesOrderID) FILTER (holds IS NULL) AS unknown_rows,
    count(DISTINCT SalesOrderID) FILTER (NOT holds) AS failed_orders
FROM verdicts
GROUP BY expectation
