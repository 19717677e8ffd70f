WITH {{layers}},
product_keys AS (
    SELECT ProductID, row_number() OVER (ORDER BY ProductID) AS product_key
    FROM (SELECT ProductID FROM published_products UNION SELECT ProductID FROM sales)
    WHERE ProductID IS NOT NULL
),
customers AS (
    SELECT CustomerID, row_number() OVER (ORDER BY CustomerID) AS customer_key,
        min(OrderDate) AS first_order_date
    FROM sales WHERE CustomerID IS NOT NULL GROUP BY CustomerID
)
SELECT SalesOrderID, SalesOrderDetailID, TotalLineExtendedPrice,
    coalesce(product_key, 0) AS product_key, coalesce(customer_key, 0) AS customer_key,
    coalesce(strftime(OrderDate, '%Y%m%d')::int, 0) AS order_date_key,
    coalesce(strftime(ShipDate, '%Y%m%d')::int, 0) AS ship_date_key,
    ProductID, ProductID IS NOT NULL AND NOT product_found AS product_inferred,
    ProductCategoryName, CustomerID, first_order_date
FROM sales LEFT JOIN product_keys USING (ProductID) LEFT JOIN customers USING (CustomerID)
