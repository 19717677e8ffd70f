WITH {{layers}}, {{feeds}}
SELECT SalesOrderID, SalesOrderDetailID, OrderQty, ProductID, UnitPrice, UnitPriceDiscount,
    {{line_price}} AS TotalLineExtendedPrice, update_id, changed_at
FROM line_upserts
