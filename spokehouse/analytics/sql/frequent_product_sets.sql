WITH {{layers}},
entries AS (
    SELECT DISTINCT SalesOrderID, ProductID
    FROM lines
    WHERE SalesOrderID IS NOT NULL AND ProductID IS NOT NULL
),
pairs AS (
    SELECT SalesOrderID, a.ProductID AS p1, b.ProductID AS p2
    FROM entries a JOIN entries b USING (SalesOrderID)
    WHERE p1 < p2
    QUALIFY count(*) OVER (PARTITION BY p1, p2) >= 10
),
triples AS (
    SELECT s.*, ProductID AS p3
    FROM pairs s JOIN entries USING (SalesOrderID)
    WHERE p2 < p3
    QUALIFY count(*) OVER (PARTITION BY p1, p2, p3) >= 10
),
quadruples AS (
    SELECT s.*, ProductID AS p4
    FROM triples s JOIN entries USING (SalesOrderID)
    WHERE p3 < p4
    QUALIFY count(*) OVER (PARTITION BY p1, p2, p3, p4) >= 10
)
SELECT array_to_string(ids, ',') AS product_ids, len(ids)::int AS set_size, count(*) AS order_count
FROM (
    SELECT [p1, p2] AS ids FROM pairs
    UNION ALL SELECT [p1, p2, p3] FROM triples
    UNION ALL SELECT [p1, p2, p3, p4] FROM quadruples
)
GROUP BY ids
