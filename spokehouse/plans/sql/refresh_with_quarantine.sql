WITH {{layers}},
header_outcomes AS (
    SELECT *, CASE
        WHEN SalesOrderID IS NULL THEN 'null_key'
        WHEN count(DISTINCT h) OVER (PARTITION BY SalesOrderID) > 1 THEN 'conflict'
        WHEN row_number() OVER (PARTITION BY SalesOrderID) > 1 THEN 'repeat'
        ELSE 'accepted'
    END AS outcome
    FROM headers h
),
line_outcomes AS (
    SELECT *, CASE
        WHEN SalesOrderDetailID IS NULL THEN 'null_key'
        WHEN count(DISTINCT l) OVER (PARTITION BY SalesOrderDetailID) > 1 THEN 'conflict'
        WHEN row_number() OVER (PARTITION BY SalesOrderDetailID) > 1 THEN 'repeat'
        WHEN NOT EXISTS (
            FROM header_outcomes h WHERE h.outcome = 'accepted' AND h.SalesOrderID = l.SalesOrderID
        ) THEN 'no_order'
        WHEN NOT EXISTS (FROM typed_products p WHERE p.ProductID = l.ProductID) THEN 'no_product'
        ELSE 'accepted'
    END AS outcome
    FROM lines l
)
SELECT dataset, outcome, count(*) AS row_count, coalesce(sum(amount), 0)::decimal(28,4) AS amount
FROM (
    SELECT 'sales_order_header' AS dataset, outcome, Freight AS amount FROM header_outcomes
    UNION ALL
    SELECT 'sales_order_detail', outcome, {{line_price}} FROM line_outcomes
)
GROUP BY dataset, outcome
