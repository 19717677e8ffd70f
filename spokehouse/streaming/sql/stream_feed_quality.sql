WITH {{layers}}, {{feeds}}
SELECT changed_at::date AS change_date, count(*) AS deliveries, count(DISTINCT update_id) AS changes,
    count(DISTINCT update_id) FILTER (change_type = 'delete') AS deletes,
    count(DISTINCT update_id) FILTER (received_at > changed_at + INTERVAL 24 HOURS) AS late_changes,
    count(DISTINCT update_id) FILTER (SalesOrderID IS NULL) AS null_keys,
    count(DISTINCT update_id) FILTER (change_type <> 'delete' AND OrderDate IS NULL)
        AS undated_upserts
FROM header_deliveries
GROUP BY change_date
