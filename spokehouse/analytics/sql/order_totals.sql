WITH {{layers}}
SELECT SalesOrderID, min(OrderDate) AS OrderDate, count(*) AS line_count,
    count(DISTINCT ProductID) AS product_count,
    count(*) FILTER (TotalLineExtendedPrice IS NULL) AS unpriced_lines,
    coalesce(sum(OrderQty), 0)::bigint AS units,
    coalesce(sum(TotalLineExtendedPrice), 0)::decimal(28,4) AS subtotal,
    coalesce(max(TotalOrderFreight), 0)::decimal(18,4) AS freight,
    (subtotal + freight)::decimal(28,4) AS total_due
FROM published_orders
GROUP BY SalesOrderID
