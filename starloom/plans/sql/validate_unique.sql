-- Repeated primary and business keys of the stored warehouse, NULL keys ignored.
SELECT 'wh_dim_date' AS table_name, 'date_key' AS key_columns, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT date_key FROM wh_dim_date WHERE date_key IS NOT NULL GROUP BY date_key HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'wh_dim_date' AS table_name, 'full_date' AS key_columns, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT full_date FROM wh_dim_date WHERE full_date IS NOT NULL GROUP BY full_date HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'wh_dim_product_category' AS table_name, 'product_category_key' AS key_columns, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT product_category_key FROM wh_dim_product_category WHERE product_category_key IS NOT NULL GROUP BY product_category_key HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'wh_dim_product_category' AS table_name, 'category_name' AS key_columns, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT category_name FROM wh_dim_product_category WHERE category_name IS NOT NULL GROUP BY category_name HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'wh_dim_pet_category' AS table_name, 'pet_category_key' AS key_columns, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT pet_category_key FROM wh_dim_pet_category WHERE pet_category_key IS NOT NULL GROUP BY pet_category_key HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'wh_dim_pet_category' AS table_name, 'category_name' AS key_columns, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT category_name FROM wh_dim_pet_category WHERE category_name IS NOT NULL GROUP BY category_name HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'wh_dim_customer' AS table_name, 'customer_key' AS key_columns, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT customer_key FROM wh_dim_customer WHERE customer_key IS NOT NULL GROUP BY customer_key HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'wh_dim_customer' AS table_name, 'source_file,source_customer_id' AS key_columns, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT source_file, source_customer_id FROM wh_dim_customer WHERE source_file IS NOT NULL AND source_customer_id IS NOT NULL GROUP BY source_file, source_customer_id HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'wh_dim_seller' AS table_name, 'seller_key' AS key_columns, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT seller_key FROM wh_dim_seller WHERE seller_key IS NOT NULL GROUP BY seller_key HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'wh_dim_seller' AS table_name, 'source_file,source_seller_id' AS key_columns, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT source_file, source_seller_id FROM wh_dim_seller WHERE source_file IS NOT NULL AND source_seller_id IS NOT NULL GROUP BY source_file, source_seller_id HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'wh_dim_store' AS table_name, 'store_key' AS key_columns, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT store_key FROM wh_dim_store WHERE store_key IS NOT NULL GROUP BY store_key HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'wh_dim_store' AS table_name, 'store_natural_key' AS key_columns, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT store_natural_key FROM wh_dim_store WHERE store_natural_key IS NOT NULL GROUP BY store_natural_key HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'wh_dim_supplier' AS table_name, 'supplier_key' AS key_columns, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT supplier_key FROM wh_dim_supplier WHERE supplier_key IS NOT NULL GROUP BY supplier_key HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'wh_dim_supplier' AS table_name, 'supplier_natural_key' AS key_columns, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT supplier_natural_key FROM wh_dim_supplier WHERE supplier_natural_key IS NOT NULL GROUP BY supplier_natural_key HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'wh_dim_product' AS table_name, 'product_key' AS key_columns, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT product_key FROM wh_dim_product WHERE product_key IS NOT NULL GROUP BY product_key HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'wh_dim_product' AS table_name, 'source_file,source_product_id' AS key_columns, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT source_file, source_product_id FROM wh_dim_product WHERE source_file IS NOT NULL AND source_product_id IS NOT NULL GROUP BY source_file, source_product_id HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'wh_fact_sales' AS table_name, 'sale_key' AS key_columns, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT sale_key FROM wh_fact_sales WHERE sale_key IS NOT NULL GROUP BY sale_key HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'wh_fact_sales' AS table_name, 'source_file,source_sale_id' AS key_columns, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT source_file, source_sale_id FROM wh_fact_sales WHERE source_file IS NOT NULL AND source_sale_id IS NOT NULL GROUP BY source_file, source_sale_id HAVING count(*) > 1)) AS violations
