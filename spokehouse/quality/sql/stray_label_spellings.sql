WITH {{layers}},
spellings AS (
    SELECT column_name, spelling, count(*) AS product_count
    FROM published_products
    UNPIVOT (spelling FOR column_name IN (Color, ProductCategoryName, ProductSubCategoryName))
    GROUP BY ALL
)
SELECT *, first_value(spelling) OVER (
    PARTITION BY column_name,
        lower(nfc_normalize(regexp_replace(spelling, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')))
    ORDER BY product_count DESC, spelling
) AS usual_spelling
FROM spellings
QUALIFY spelling <> usual_spelling
