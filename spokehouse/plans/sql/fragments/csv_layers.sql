-- All layers over the archived CSV export, and how far a load of it gets.
files AS (FROM extract_files),
{{csv_files}},
{{layers_over_raw}},
progress AS (
    SELECT landed, landed AND violations = 0 AS published
    FROM (
        SELECT NOT EXISTS (FROM checked_files WHERE missing <> []) AS landed,
            (SELECT sum(violations) FROM key_checks) AS violations
    )
)
