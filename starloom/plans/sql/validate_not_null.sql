-- NULLs in each required column of the stored warehouse.
SELECT 'wh_dim_date' AS table_name, 'date_key' AS column_name, CAST(count(*) FILTER (WHERE date_key IS NULL) AS BIGINT) AS violations FROM wh_dim_date
UNION ALL
SELECT 'wh_dim_date' AS table_name, 'full_date' AS column_name, CAST(count(*) FILTER (WHERE full_date IS NULL) AS BIGINT) AS violations FROM wh_dim_date
UNION ALL
SELECT 'wh_dim_date' AS table_name, 'year' AS column_name, CAST(count(*) FILTER (WHERE year IS NULL) AS BIGINT) AS violations FROM wh_dim_date
UNION ALL
SELECT 'wh_dim_date' AS table_name, 'quarter' AS column_name, CAST(count(*) FILTER (WHERE quarter IS NULL) AS BIGINT) AS violations FROM wh_dim_date
UNION ALL
SELECT 'wh_dim_date' AS table_name, 'month' AS column_name, CAST(count(*) FILTER (WHERE month IS NULL) AS BIGINT) AS violations FROM wh_dim_date
UNION ALL
SELECT 'wh_dim_date' AS table_name, 'day' AS column_name, CAST(count(*) FILTER (WHERE day IS NULL) AS BIGINT) AS violations FROM wh_dim_date
UNION ALL
SELECT 'wh_dim_date' AS table_name, 'day_of_week' AS column_name, CAST(count(*) FILTER (WHERE day_of_week IS NULL) AS BIGINT) AS violations FROM wh_dim_date
UNION ALL
SELECT 'wh_dim_product_category' AS table_name, 'product_category_key' AS column_name, CAST(count(*) FILTER (WHERE product_category_key IS NULL) AS BIGINT) AS violations FROM wh_dim_product_category
UNION ALL
SELECT 'wh_dim_product_category' AS table_name, 'category_name' AS column_name, CAST(count(*) FILTER (WHERE category_name IS NULL) AS BIGINT) AS violations FROM wh_dim_product_category
UNION ALL
SELECT 'wh_dim_pet_category' AS table_name, 'pet_category_key' AS column_name, CAST(count(*) FILTER (WHERE pet_category_key IS NULL) AS BIGINT) AS violations FROM wh_dim_pet_category
UNION ALL
SELECT 'wh_dim_pet_category' AS table_name, 'category_name' AS column_name, CAST(count(*) FILTER (WHERE category_name IS NULL) AS BIGINT) AS violations FROM wh_dim_pet_category
UNION ALL
SELECT 'wh_dim_customer' AS table_name, 'customer_key' AS column_name, CAST(count(*) FILTER (WHERE customer_key IS NULL) AS BIGINT) AS violations FROM wh_dim_customer
UNION ALL
SELECT 'wh_dim_customer' AS table_name, 'source_file' AS column_name, CAST(count(*) FILTER (WHERE source_file IS NULL) AS BIGINT) AS violations FROM wh_dim_customer
UNION ALL
SELECT 'wh_dim_customer' AS table_name, 'source_customer_id' AS column_name, CAST(count(*) FILTER (WHERE source_customer_id IS NULL) AS BIGINT) AS violations FROM wh_dim_customer
UNION ALL
SELECT 'wh_dim_seller' AS table_name, 'seller_key' AS column_name, CAST(count(*) FILTER (WHERE seller_key IS NULL) AS BIGINT) AS violations FROM wh_dim_seller
UNION ALL
SELECT 'wh_dim_seller' AS table_name, 'source_file' AS column_name, CAST(count(*) FILTER (WHERE source_file IS NULL) AS BIGINT) AS violations FROM wh_dim_seller
UNION ALL
SELECT 'wh_dim_seller' AS table_name, 'source_seller_id' AS column_name, CAST(count(*) FILTER (WHERE source_seller_id IS NULL) AS BIGINT) AS violations FROM wh_dim_seller
UNION ALL
SELECT 'wh_dim_store' AS table_name, 'store_key' AS column_name, CAST(count(*) FILTER (WHERE store_key IS NULL) AS BIGINT) AS violations FROM wh_dim_store
UNION ALL
SELECT 'wh_dim_store' AS table_name, 'store_natural_key' AS column_name, CAST(count(*) FILTER (WHERE store_natural_key IS NULL) AS BIGINT) AS violations FROM wh_dim_store
UNION ALL
SELECT 'wh_dim_supplier' AS table_name, 'supplier_key' AS column_name, CAST(count(*) FILTER (WHERE supplier_key IS NULL) AS BIGINT) AS violations FROM wh_dim_supplier
UNION ALL
SELECT 'wh_dim_supplier' AS table_name, 'supplier_natural_key' AS column_name, CAST(count(*) FILTER (WHERE supplier_natural_key IS NULL) AS BIGINT) AS violations FROM wh_dim_supplier
UNION ALL
SELECT 'wh_dim_product' AS table_name, 'product_key' AS column_name, CAST(count(*) FILTER (WHERE product_key IS NULL) AS BIGINT) AS violations FROM wh_dim_product
UNION ALL
SELECT 'wh_dim_product' AS table_name, 'source_file' AS column_name, CAST(count(*) FILTER (WHERE source_file IS NULL) AS BIGINT) AS violations FROM wh_dim_product
UNION ALL
SELECT 'wh_dim_product' AS table_name, 'source_product_id' AS column_name, CAST(count(*) FILTER (WHERE source_product_id IS NULL) AS BIGINT) AS violations FROM wh_dim_product
UNION ALL
SELECT 'wh_dim_product' AS table_name, 'product_category_key' AS column_name, CAST(count(*) FILTER (WHERE product_category_key IS NULL) AS BIGINT) AS violations FROM wh_dim_product
UNION ALL
SELECT 'wh_dim_product' AS table_name, 'pet_category_key' AS column_name, CAST(count(*) FILTER (WHERE pet_category_key IS NULL) AS BIGINT) AS violations FROM wh_dim_product
UNION ALL
SELECT 'wh_dim_product' AS table_name, 'supplier_key' AS column_name, CAST(count(*) FILTER (WHERE supplier_key IS NULL) AS BIGINT) AS violations FROM wh_dim_product
UNION ALL
SELECT 'wh_fact_sales' AS table_name, 'sale_key' AS column_name, CAST(count(*) FILTER (WHERE sale_key IS NULL) AS BIGINT) AS violations FROM wh_fact_sales
UNION ALL
SELECT 'wh_fact_sales' AS table_name, 'source_file' AS column_name, CAST(count(*) FILTER (WHERE source_file IS NULL) AS BIGINT) AS violations FROM wh_fact_sales
UNION ALL
SELECT 'wh_fact_sales' AS table_name, 'source_sale_id' AS column_name, CAST(count(*) FILTER (WHERE source_sale_id IS NULL) AS BIGINT) AS violations FROM wh_fact_sales
UNION ALL
SELECT 'wh_fact_sales' AS table_name, 'date_key' AS column_name, CAST(count(*) FILTER (WHERE date_key IS NULL) AS BIGINT) AS violations FROM wh_fact_sales
UNION ALL
SELECT 'wh_fact_sales' AS table_name, 'customer_key' AS column_name, CAST(count(*) FILTER (WHERE customer_key IS NULL) AS BIGINT) AS violations FROM wh_fact_sales
UNION ALL
SELECT 'wh_fact_sales' AS table_name, 'seller_key' AS column_name, CAST(count(*) FILTER (WHERE seller_key IS NULL) AS BIGINT) AS violations FROM wh_fact_sales
UNION ALL
SELECT 'wh_fact_sales' AS table_name, 'product_key' AS column_name, CAST(count(*) FILTER (WHERE product_key IS NULL) AS BIGINT) AS violations FROM wh_fact_sales
UNION ALL
SELECT 'wh_fact_sales' AS table_name, 'store_key' AS column_name, CAST(count(*) FILTER (WHERE store_key IS NULL) AS BIGINT) AS violations FROM wh_fact_sales
UNION ALL
SELECT 'wh_fact_sales' AS table_name, 'sale_quantity' AS column_name, CAST(count(*) FILTER (WHERE sale_quantity IS NULL) AS BIGINT) AS violations FROM wh_fact_sales
UNION ALL
SELECT 'wh_fact_sales' AS table_name, 'sale_total_amount' AS column_name, CAST(count(*) FILTER (WHERE sale_total_amount IS NULL) AS BIGINT) AS violations FROM wh_fact_sales
