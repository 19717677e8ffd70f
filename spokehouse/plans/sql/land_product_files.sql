WITH files AS (FROM inbox_files), {{csv_files}}
SELECT file_id, file_name AS source_file, received_at, r.* EXCLUDE (file_id)
FROM raw_products r JOIN files USING (file_id)
