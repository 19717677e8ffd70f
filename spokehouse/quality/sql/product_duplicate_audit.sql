WITH {{layers}}
SELECT ProductID, preference, completeness_score, preference = 1 AS kept, ProductNumber, Color,
    ListPrice, ProductCategoryName, ProductSubCategoryName
FROM ranked_products
QUALIFY count(*) OVER (PARTITION BY ProductID) > 1
