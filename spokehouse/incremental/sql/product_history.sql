WITH {{layers}}, {{feeds}},
states AS (
    SELECT * FROM published_products
    UNION ALL BY NAME
    SELECT {{filled_product}}
    FROM product_changes
    QUALIFY row_number() OVER (PARTITION BY ProductID, changed_at ORDER BY update_id DESC) = 1
),
openers AS (
    FROM states
    WHERE ProductID IS NOT NULL
    QUALIFY [Color, ProductCategoryName, ListPrice::text] IS DISTINCT FROM
        lag([Color, ProductCategoryName, ListPrice::text])
            OVER (PARTITION BY ProductID ORDER BY changed_at NULLS FIRST)
)
SELECT ProductID, (row_number() OVER history)::int AS version, changed_at AS valid_from,
    lead(changed_at) OVER history AS valid_to, valid_to IS NULL AS is_current,
    Color, ProductCategoryName, ListPrice
FROM openers
WINDOW history AS (PARTITION BY ProductID ORDER BY changed_at NULLS FIRST)
