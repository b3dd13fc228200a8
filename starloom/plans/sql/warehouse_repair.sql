-- over: stored
-- Sales that stay when repeated members become one and unlinked or repeated sales go.
SELECT sale_key, source_file, source_sale_id, date_key, customer_key, seller_key, product_key, store_key, sale_quantity, unit_price, sale_total_amount
FROM (
    SELECT f.* REPLACE (c.kept AS customer_key, s.kept AS seller_key, p.kept AS product_key, t.kept AS store_key)
    FROM fact_sales f
    JOIN (SELECT DISTINCT date_key FROM dim_date) d USING (date_key)
    JOIN (SELECT customer_key, min(customer_key) OVER (PARTITION BY source_file, source_customer_id) AS kept FROM dim_customer) c USING (customer_key)
    JOIN (SELECT seller_key, min(seller_key) OVER (PARTITION BY source_file, source_seller_id) AS kept FROM dim_seller) s USING (seller_key)
    JOIN (SELECT product_key, min(product_key) OVER (PARTITION BY source_file, source_product_id) AS kept FROM dim_product) p USING (product_key)
    JOIN (SELECT store_key, min(store_key) OVER (PARTITION BY store_natural_key) AS kept FROM dim_store) t USING (store_key)
)
QUALIFY row_number() OVER (PARTITION BY source_file, source_sale_id ORDER BY sale_key) = 1
