WITH {{layers}}, {{feeds}}
SELECT update_id, SalesOrderID, SalesOrderDetailID, received_at,
    if(SalesOrderID IS NULL, 'null_key', 'no_order') AS reason
FROM line_changes l ANTI JOIN headers USING (SalesOrderID)
WHERE change_type <> 'delete' AND NOT EXISTS (
    FROM header_changes h
    WHERE h.change_type <> 'delete' AND h.SalesOrderID = l.SalesOrderID
        AND h.received_at <= l.received_at + INTERVAL 1 HOUR
)
