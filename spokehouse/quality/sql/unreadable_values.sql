WITH {{cells}}
SELECT dataset, record_key, column_name,
    replace(lower(split_part(column_type, '(', 1)), 'integer', 'int') AS expected_type, raw_value
FROM cells
WHERE trim(raw_value, ' ') <> '' AND typed_value IS NULL
