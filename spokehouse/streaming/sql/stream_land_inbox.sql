WITH files AS (FROM inbox_files), {{csv_files}},
arrivals AS (
    SELECT file_id, dataset, CASE
        WHEN missing <> [] THEN 'refused'
        WHEN file_id = min(file_id) OVER (PARTITION BY dataset, file_name, content) THEN 'loaded'
        ELSE 'resent'
    END AS outcome
    FROM checked_files
),
sizes AS (
    SELECT file_id, count(*) AS record_count, sum(list_count(cells)) AS filled_values
    FROM records
    GROUP BY file_id
)
SELECT dataset,
    count(*) FILTER (outcome = 'loaded') AS files_loaded,
    count(*) FILTER (outcome = 'resent') AS files_resent,
    count(*) FILTER (outcome = 'refused') AS files_refused,
    coalesce(sum(record_count) FILTER (outcome = 'loaded'), 0)::bigint AS record_count,
    coalesce(sum(filled_values) FILTER (outcome = 'loaded'), 0)::bigint AS filled_values
FROM required_columns LEFT JOIN arrivals USING (dataset) LEFT JOIN sizes USING (file_id)
GROUP BY dataset
