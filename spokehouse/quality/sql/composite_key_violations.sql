WITH {{layers}}
SELECT SalesOrderID, ProductID, count(*) AS row_count,
    count(DISTINCT SalesOrderDetailID) AS line_ids, coalesce(sum(OrderQty), 0)::bigint AS units
FROM lines
GROUP BY SalesOrderID, ProductID
HAVING count(*) > 1
