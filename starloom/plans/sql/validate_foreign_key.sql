-- Non-NULL references from products and facts to missing dimension rows.
SELECT 'wh_dim_product' AS child_table, 'product_category_key' AS child_column, 'wh_dim_product_category' AS parent_table, (SELECT CAST(count(*) AS BIGINT) FROM wh_dim_product x WHERE x.product_category_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_dim_product_category y WHERE y.product_category_key = x.product_category_key)) AS violations
UNION ALL
SELECT 'wh_dim_product' AS child_table, 'pet_category_key' AS child_column, 'wh_dim_pet_category' AS parent_table, (SELECT CAST(count(*) AS BIGINT) FROM wh_dim_product x WHERE x.pet_category_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_dim_pet_category y WHERE y.pet_category_key = x.pet_category_key)) AS violations
UNION ALL
SELECT 'wh_dim_product' AS child_table, 'supplier_key' AS child_column, 'wh_dim_supplier' AS parent_table, (SELECT CAST(count(*) AS BIGINT) FROM wh_dim_product x WHERE x.supplier_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_dim_supplier y WHERE y.supplier_key = x.supplier_key)) AS violations
UNION ALL
SELECT 'wh_fact_sales' AS child_table, 'date_key' AS child_column, 'wh_dim_date' AS parent_table, (SELECT CAST(count(*) AS BIGINT) FROM wh_fact_sales x WHERE x.date_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_dim_date y WHERE y.date_key = x.date_key)) AS violations
UNION ALL
SELECT 'wh_fact_sales' AS child_table, 'customer_key' AS child_column, 'wh_dim_customer' AS parent_table, (SELECT CAST(count(*) AS BIGINT) FROM wh_fact_sales x WHERE x.customer_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_dim_customer y WHERE y.customer_key = x.customer_key)) AS violations
UNION ALL
SELECT 'wh_fact_sales' AS child_table, 'seller_key' AS child_column, 'wh_dim_seller' AS parent_table, (SELECT CAST(count(*) AS BIGINT) FROM wh_fact_sales x WHERE x.seller_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_dim_seller y WHERE y.seller_key = x.seller_key)) AS violations
UNION ALL
SELECT 'wh_fact_sales' AS child_table, 'product_key' AS child_column, 'wh_dim_product' AS parent_table, (SELECT CAST(count(*) AS BIGINT) FROM wh_fact_sales x WHERE x.product_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_dim_product y WHERE y.product_key = x.product_key)) AS violations
UNION ALL
SELECT 'wh_fact_sales' AS child_table, 'store_key' AS child_column, 'wh_dim_store' AS parent_table, (SELECT CAST(count(*) AS BIGINT) FROM wh_fact_sales x WHERE x.store_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_dim_store y WHERE y.store_key = x.store_key)) AS violations
