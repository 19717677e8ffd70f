WITH {{layers}}, {{feeds}}
SELECT update_id, change_type, SalesOrderID, SalesOrderDetailID,
    EXISTS (FROM lines l WHERE l.SalesOrderDetailID = c.SalesOrderDetailID) AS line_known
FROM line_changes c ANTI JOIN lines USING (SalesOrderID, SalesOrderDetailID)
