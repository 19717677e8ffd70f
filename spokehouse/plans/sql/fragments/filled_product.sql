* REPLACE (
    coalesce(Color, 'N/A') AS Color,
    coalesce(ProductCategoryName, {{implied_category}}) AS ProductCategoryName
)
