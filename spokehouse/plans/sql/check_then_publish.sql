WITH first_load AS (
    WITH {{csv_layers}}
    SELECT * REPLACE (if((SELECT landed FROM progress), violations, NULL) AS violations)
    FROM ({{load_outcome}})
),
second_load AS (WITH {{layers}} {{load_outcome}}),
loads AS (SELECT 1 AS load_number, * FROM first_load UNION ALL SELECT 2, * FROM second_load)
SELECT load_number, table_name, coalesce(violations = 0, false) AS accepted, violations,
    last_value(if(violations = 0, row_count, NULL) IGNORE NULLS)
        OVER (PARTITION BY table_name ORDER BY load_number) AS row_count
FROM loads
