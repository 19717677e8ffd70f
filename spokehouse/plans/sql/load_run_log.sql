WITH loads (load_id, short_files, violations, stored, published) AS (
    (
        WITH files AS (FROM extract_files), {{csv_files}}, {{layers_over_raw}}
        SELECT 'branch', (SELECT count(*) FROM checked_files WHERE missing <> []), {{load_figures}}
    )
    UNION ALL (
        WITH files AS (FROM inbox_files), {{csv_files}}, {{layers_over_raw}}
        SELECT 'inbox', (SELECT count(*) FROM checked_files WHERE missing <> []), {{load_figures}}
    )
    UNION ALL (WITH {{layers}} SELECT 'main', 0, {{load_figures}})
),
attempts AS (
    SELECT *, CASE
        WHEN short_files > 0 THEN 'missing_columns'
        WHEN violations > 0 THEN 'broken_keys'
        WHEN attempt = min(attempt) OVER (PARTITION BY load_id) THEN 'completed'
        ELSE 'skipped'
    END AS status
    FROM (VALUES (1, 'branch'), (2, 'inbox'), (3, 'branch'), (4, 'inbox'), (5, 'main'))
        submitted (attempt, load_id)
    JOIN loads USING (load_id)
)
SELECT attempt, load_id, status, if(short_files > 0, short_files, violations)::bigint AS problems,
    CASE status WHEN 'completed' THEN 10 WHEN 'broken_keys' THEN 6 ELSE 0 END AS tables_written,
    last_value(if(status IN ('completed', 'broken_keys'), stored, NULL) IGNORE NULLS)
        OVER (ORDER BY attempt) AS stored_lines,
    last_value(if(status = 'completed', published, NULL) IGNORE NULLS)
        OVER (ORDER BY attempt) AS published_lines
FROM attempts
