WITH files AS (FROM inbox_files), {{csv_files}}
SELECT file_id, dataset, file_name, len(names)::int AS header_columns,
    coalesce(array_to_string(missing, ','), '') AS missing_columns, missing = [] AS passed
FROM checked_files
