-- All layers over the Parquet exports.
raw_products AS (FROM products),
raw_sales_order_header AS (FROM sales_order_header),
raw_sales_order_detail AS (FROM sales_order_detail),
{{layers_over_raw}}
