-- over: stored
-- union-of: fact_business_key_duplicates fact_required_links_are_not_null fact_orphan_date_keys fact_orphan_customer_keys fact_orphan_seller_keys fact_orphan_product_keys fact_orphan_store_keys dim_customer_business_key_duplicates dim_seller_business_key_duplicates dim_product_business_key_duplicates dim_store_business_key_duplicates dim_supplier_business_key_duplicates dim_category_duplicates
-- The thirteen structural checks on the stored warehouse, by check name.
