WITH {{layers}}, {{feeds}},
latest AS (
    SELECT * EXCLUDE (update_id, changed_at)
    FROM product_changes
    WHERE ProductID IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ProductID ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT *, 'unchanged' AS merge_action FROM published_products ANTI JOIN latest USING (ProductID)
UNION ALL
SELECT revised.*, CASE
    WHEN earlier.ProductID IS NULL THEN 'inserted'
    WHEN revised IS DISTINCT FROM earlier THEN 'updated'
    ELSE 'unchanged'
END
FROM (SELECT {{filled_product}} FROM latest) revised
LEFT JOIN published_products earlier ON revised.ProductID = earlier.ProductID
