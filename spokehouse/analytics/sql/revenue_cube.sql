WITH {{layers}}
SELECT grouping(OrderYear, ProductCategoryName, Color)::int AS rolled_up,
    OrderYear, ProductCategoryName, Color, count(*) AS line_count,
    count(DISTINCT SalesOrderID) AS order_count, sum(OrderQty)::bigint AS units,
    sum(TotalLineExtendedPrice)::decimal(28,4) AS Revenue
FROM sales
GROUP BY CUBE (OrderYear, ProductCategoryName, Color)
HAVING count(*) > 0
