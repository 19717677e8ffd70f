-- The store, publish and analysis layers over three raw tables.
typed_products AS (SELECT {{typed products}} FROM raw_products),
headers AS (SELECT {{typed sales_order_header}} FROM raw_sales_order_header),
lines AS (SELECT {{typed sales_order_detail}} FROM raw_sales_order_detail),
scored_products AS (SELECT *, {{completeness}} AS completeness_score FROM typed_products),
ranked_products AS (
    SELECT *, row_number() OVER (
        PARTITION BY ProductID
        ORDER BY completeness_score DESC, ProductCategoryName DESC, ProductSubCategoryName DESC,
            ProductNumber DESC, ProductDesc DESC, MakeFlag DESC, Color DESC, SafetyStockLevel DESC,
            ReorderPoint DESC, StandardCost DESC, ListPrice DESC, Size DESC,
            SizeUnitMeasureCode DESC, Weight DESC, WeightUnitMeasureCode DESC
    )::int AS preference
    FROM scored_products
),
stored_products AS (
    SELECT * EXCLUDE (completeness_score, preference) FROM ranked_products WHERE preference = 1
),
{{layers_over_store}},
key_checks (check_type, table_name, column_name, row_count, violations) AS (
    SELECT 'primary', 'store_products', 'ProductID', count(*),
        (SELECT count(*) FROM (SELECT 1 FROM stored_products GROUP BY ProductID HAVING count(*) > 1))
    FROM stored_products
    UNION ALL
    SELECT 'primary', 'store_sales_order_header', 'SalesOrderID', count(*),
        (SELECT count(*) FROM (SELECT 1 FROM headers GROUP BY SalesOrderID HAVING count(*) > 1))
    FROM headers
    UNION ALL
    SELECT 'primary', 'store_sales_order_detail', 'SalesOrderDetailID', count(*),
        (SELECT count(*) FROM (SELECT 1 FROM lines GROUP BY SalesOrderDetailID HAVING count(*) > 1))
    FROM lines
    UNION ALL
    SELECT 'foreign', 'store_sales_order_detail', 'SalesOrderID', count(*),
        (SELECT count(*) FROM lines ANTI JOIN headers USING (SalesOrderID))
    FROM lines
    UNION ALL
    SELECT 'foreign', 'store_sales_order_detail', 'ProductID', count(*),
        (SELECT count(*) FROM lines ANTI JOIN stored_products USING (ProductID))
    FROM lines
)
