WITH headers AS (
    SELECT trim(r.OrderDate, ' ') AS order_text, trim(r.ShipDate, ' ') AS ship_text,
        {{typed sales_order_header}}
    FROM sales_order_header r
)
SELECT
    CASE WHEN coalesce(order_text, '') = '' THEN 'missing' WHEN OrderDate IS NULL THEN 'unreadable'
        WHEN order_text LIKE '%-%-%' THEN 'day' ELSE 'month' END AS order_date_precision,
    CASE WHEN coalesce(ship_text, '') = '' THEN 'missing' WHEN ShipDate IS NULL THEN 'unreadable'
        WHEN ship_text LIKE '%-%-%' THEN 'day' ELSE 'month' END AS ship_date_precision,
    count(*) AS header_rows,
    count(*) FILTER (ShipDate < OrderDate) AS reversed_rows,
    avg({{lead_time}}) AS avg_lead_time
FROM headers
GROUP BY ALL
