WITH {{layers}},
sources AS (
    SELECT ProductID, ProductSubCategoryName, ProductCategoryName AS given,
        {{implied_category}} AS implied,
        CASE
            WHEN given IS NULL THEN if(implied IS NULL, 'unmapped', 'derived')
            WHEN given <> implied THEN 'conflict'
            ELSE 'given'
        END AS category_source
    FROM stored_products
)
SELECT ProductSubCategoryName, coalesce(given, implied) AS ProductCategoryName, category_source,
    count(DISTINCT [s.ProductID]) AS product_count, count(SalesOrderID) AS line_count,
    coalesce(sum(TotalLineExtendedPrice), 0)::decimal(28,4) AS Revenue
FROM sources s LEFT JOIN published_orders USING (ProductID)
GROUP BY ALL
