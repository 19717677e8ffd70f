WITH {{layers}}, {{feeds}},
prices AS (
    FROM product_changes
    QUALIFY row_number() OVER (PARTITION BY ProductID, changed_at ORDER BY update_id DESC) = 1
)
SELECT SalesOrderID, SalesOrderDetailID, s.ProductID, OrderDate, UnitPrice,
    c.update_id AS price_update_id,
    if(c.update_id IS NULL, s.ListPrice, c.ListPrice) AS list_price,
    (list_price::decimal(19,4) - UnitPrice)::decimal(19,4) AS unit_markdown
FROM sales s ASOF LEFT JOIN prices c
    ON s.ProductID = c.ProductID AND s.OrderDate::timestamp >= c.changed_at
