-- The publish and analysis layers over three store tables.
published_products AS (SELECT {{filled_product}} FROM stored_products),
published_orders AS (SELECT {{published_line}} FROM lines l JOIN headers h USING (SalesOrderID)),
sales AS (
    SELECT o.*, year(OrderDate)::int AS OrderYear, p.ProductID IS NOT NULL AS product_found,
        p.* EXCLUDE (ProductID)
    FROM published_orders o LEFT JOIN published_products p ON o.ProductID = p.ProductID
),
top_colors AS (
    SELECT OrderYear, Color, sum(TotalLineExtendedPrice)::decimal(28,4) AS Revenue,
        count(*) AS line_count
    FROM sales
    GROUP BY OrderYear, Color
    QUALIFY row_number() OVER (PARTITION BY OrderYear ORDER BY Revenue DESC, Color NULLS FIRST) = 1
)
