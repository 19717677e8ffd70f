WITH {{layers}}
SELECT SalesOrderID, SalesOrderDetailID, ProductID, OrderYear, OrderQty, LeadTimeInBusinessDays,
    TotalLineExtendedPrice, product_found, ProductDesc, Color, ProductCategoryName,
    ProductSubCategoryName
FROM sales
