WITH files AS (FROM extract_files), {{csv_files}},
columns AS (
    SELECT dataset, unnest(required) AS column_name, generate_subscripts(required, 1) AS position
    FROM required_columns
)
SELECT 'raw_' || dataset AS table_name, column_name, count(cells) AS row_count,
    count(cells[position]) AS filled_count,
    coalesce(sum(length(cells[position])), 0)::bigint AS total_chars
FROM columns LEFT JOIN records USING (dataset)
WHERE NOT EXISTS (FROM checked_files WHERE missing <> [])
GROUP BY ALL
