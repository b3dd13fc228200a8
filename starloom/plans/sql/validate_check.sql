-- Rows breaking each range rule of the stored warehouse; NULL passes.
SELECT 'wh_dim_date' AS table_name, 'quarter' AS column_name, CAST(count(*) FILTER (WHERE quarter IS NOT NULL AND NOT (quarter BETWEEN 1 AND 4)) AS BIGINT) AS violations FROM wh_dim_date
UNION ALL
SELECT 'wh_dim_date' AS table_name, 'month' AS column_name, CAST(count(*) FILTER (WHERE month IS NOT NULL AND NOT (month BETWEEN 1 AND 12)) AS BIGINT) AS violations FROM wh_dim_date
UNION ALL
SELECT 'wh_dim_date' AS table_name, 'day' AS column_name, CAST(count(*) FILTER (WHERE day IS NOT NULL AND NOT (day BETWEEN 1 AND 31)) AS BIGINT) AS violations FROM wh_dim_date
UNION ALL
SELECT 'wh_dim_date' AS table_name, 'day_of_week' AS column_name, CAST(count(*) FILTER (WHERE day_of_week IS NOT NULL AND NOT (day_of_week BETWEEN 1 AND 7)) AS BIGINT) AS violations FROM wh_dim_date
UNION ALL
SELECT 'wh_dim_customer' AS table_name, 'age' AS column_name, CAST(count(*) FILTER (WHERE age IS NOT NULL AND NOT (age >= 0)) AS BIGINT) AS violations FROM wh_dim_customer
UNION ALL
SELECT 'wh_dim_product' AS table_name, 'price' AS column_name, CAST(count(*) FILTER (WHERE price IS NOT NULL AND NOT (price >= 0)) AS BIGINT) AS violations FROM wh_dim_product
UNION ALL
SELECT 'wh_dim_product' AS table_name, 'stock_quantity' AS column_name, CAST(count(*) FILTER (WHERE stock_quantity IS NOT NULL AND NOT (stock_quantity >= 0)) AS BIGINT) AS violations FROM wh_dim_product
UNION ALL
SELECT 'wh_dim_product' AS table_name, 'weight' AS column_name, CAST(count(*) FILTER (WHERE weight IS NOT NULL AND NOT (weight >= 0)) AS BIGINT) AS violations FROM wh_dim_product
UNION ALL
SELECT 'wh_dim_product' AS table_name, 'reviews' AS column_name, CAST(count(*) FILTER (WHERE reviews IS NOT NULL AND NOT (reviews >= 0)) AS BIGINT) AS violations FROM wh_dim_product
UNION ALL
SELECT 'wh_dim_product' AS table_name, 'rating' AS column_name, CAST(count(*) FILTER (WHERE rating IS NOT NULL AND NOT (rating BETWEEN 0 AND 5)) AS BIGINT) AS violations FROM wh_dim_product
UNION ALL
SELECT 'wh_fact_sales' AS table_name, 'sale_quantity' AS column_name, CAST(count(*) FILTER (WHERE sale_quantity IS NOT NULL AND NOT (sale_quantity >= 0)) AS BIGINT) AS violations FROM wh_fact_sales
UNION ALL
SELECT 'wh_fact_sales' AS table_name, 'unit_price' AS column_name, CAST(count(*) FILTER (WHERE unit_price IS NOT NULL AND NOT (unit_price >= 0)) AS BIGINT) AS violations FROM wh_fact_sales
UNION ALL
SELECT 'wh_fact_sales' AS table_name, 'sale_total_amount' AS column_name, CAST(count(*) FILTER (WHERE sale_total_amount IS NOT NULL AND NOT (sale_total_amount >= 0)) AS BIGINT) AS violations FROM wh_fact_sales
