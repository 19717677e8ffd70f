WITH {{layers}}
SELECT OrderYear, ProductCategoryName,
    row_number() OVER (
        PARTITION BY OrderYear, ProductCategoryName
        ORDER BY sum(TotalLineExtendedPrice) DESC, ProductID
    )::int AS revenue_rank,
    ProductID, ProductNumber, sum(OrderQty)::bigint AS units,
    sum(TotalLineExtendedPrice)::decimal(28,4) AS Revenue
FROM sales
WHERE ProductID IS NOT NULL
GROUP BY OrderYear, ProductCategoryName, ProductID, ProductNumber
QUALIFY revenue_rank <= 10
