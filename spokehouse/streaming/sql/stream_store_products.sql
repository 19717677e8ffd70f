WITH {{layers}}
SELECT * EXCLUDE (completeness_score, preference), count(*) OVER (PARTITION BY ProductID) AS rows_seen
FROM ranked_products
QUALIFY preference = 1
