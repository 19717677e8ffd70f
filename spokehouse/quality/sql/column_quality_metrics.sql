WITH {{cells}}
SELECT dataset, column_name,
    count(*) FILTER (is_row) AS row_count,
    count(*) FILTER (is_row AND raw_value IS NULL) AS null_count,
    count(*) FILTER (trim(raw_value, ' ') = '') AS blank_count,
    count(*) FILTER (trim(raw_value, ' ') <> '' AND typed_value IS NULL) AS unreadable_count,
    (null_count + blank_count + unreadable_count) / nullif(row_count, 0) AS null_rate,
    count(DISTINCT typed_value) AS distinct_count
FROM cells
GROUP BY dataset, column_name
