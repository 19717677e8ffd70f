WITH {{layers}}
SELECT 'order' AS relationship, * FROM lines ANTI JOIN headers USING (SalesOrderID)
UNION ALL
SELECT 'product', * FROM lines ANTI JOIN typed_products USING (ProductID)
