WITH {{layers}}, {{feeds}}
SELECT l.update_id AS detail_update_id, h.update_id AS header_update_id, SalesOrderID,
    SalesOrderDetailID, ProductID, OrderDate, CustomerID,
    {{lead_time}} AS LeadTimeInBusinessDays, {{line_price}} AS TotalLineExtendedPrice
FROM line_changes l JOIN header_changes h USING (SalesOrderID)
WHERE l.change_type <> 'delete' AND h.change_type <> 'delete'
    AND abs(epoch_us(l.changed_at) - epoch_us(h.changed_at)) <= 3_600_000_000
