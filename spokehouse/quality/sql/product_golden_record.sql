WITH {{layers}},
merged AS (
    SELECT ProductID,
        arg_min(COLUMNS(* EXCLUDE (ProductID, preference, completeness_score)), preference),
        count(*) AS source_rows, max(completeness_score) AS first_score
    FROM ranked_products
    WHERE ProductID IS NOT NULL
    GROUP BY ProductID
)
SELECT * EXCLUDE (first_score), {{completeness}} - first_score AS filled_columns FROM merged
