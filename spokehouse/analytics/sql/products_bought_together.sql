WITH {{layers}},
entries AS (
    SELECT *, count(*) OVER (PARTITION BY ProductID) AS holders
    FROM (SELECT DISTINCT SalesOrderID, ProductID FROM lines)
    WHERE SalesOrderID IS NOT NULL AND ProductID IS NOT NULL
)
SELECT a.ProductID,
    row_number() OVER (PARTITION BY a.ProductID ORDER BY count(*) DESC, b.ProductID)::int
        AS partner_rank,
    b.ProductID AS partner_id, count(*) AS pair_orders, pair_orders / a.holders AS confidence,
    confidence / (b.holders / (SELECT count(DISTINCT SalesOrderID) FROM entries)) AS lift
FROM entries a JOIN entries b ON a.SalesOrderID = b.SalesOrderID AND a.ProductID <> b.ProductID
GROUP BY a.ProductID, a.holders, b.ProductID, b.holders
HAVING count(*) >= 3
QUALIFY partner_rank <= 5
