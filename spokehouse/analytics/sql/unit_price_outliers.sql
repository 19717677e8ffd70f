WITH {{layers}}
SELECT SalesOrderID, SalesOrderDetailID, ProductID, OnlineOrderFlag, UnitPrice,
    quantile_disc(UnitPrice, 0.5) OVER peers AS median_price, count(*) OVER peers AS peer_lines
FROM published_orders
WHERE ProductID IS NOT NULL AND UnitPrice IS NOT NULL
WINDOW peers AS (PARTITION BY ProductID, OnlineOrderFlag)
QUALIFY peer_lines >= 5 AND median_price > 0
    AND (UnitPrice > 3 * median_price::decimal(24,4) OR 3 * UnitPrice::decimal(24,4) < median_price)
