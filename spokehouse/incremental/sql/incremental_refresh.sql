WITH {{layers}}, {{feeds}},
loaded_products AS (FROM stored_products),
loaded_headers AS (FROM headers),
loaded_lines AS (FROM lines),
all_months AS (
    SELECT date_trunc('month', received_at) AS month FROM product_updates
    UNION SELECT date_trunc('month', received_at) FROM header_updates
    UNION SELECT date_trunc('month', received_at) FROM detail_updates
)
SELECT 1 AS update_number, *
FROM (WITH months AS (FROM all_months WHERE month <> '2026-02-01'), {{updated_layers}})
UNION ALL
SELECT 2, * FROM (WITH months AS (FROM all_months), {{updated_layers}})
