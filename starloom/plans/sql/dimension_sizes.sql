-- over: stored
-- Row counts of seven stored dimensions.
SELECT 'customers' AS object_name, CAST(count(*) AS BIGINT) AS count FROM dim_customer
UNION ALL SELECT 'sellers', count(*) FROM dim_seller
UNION ALL SELECT 'products', count(*) FROM dim_product
UNION ALL SELECT 'stores', count(*) FROM dim_store
UNION ALL SELECT 'suppliers', count(*) FROM dim_supplier
UNION ALL SELECT 'product_categories', count(*) FROM dim_product_category
UNION ALL SELECT 'pet_categories', count(*) FROM dim_pet_category
