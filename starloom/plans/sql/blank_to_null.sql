-- Every export record with '' turned into NULL on the eleven numeric columns.
SELECT
    file_name,
    record_no,
    id,
    customer_first_name,
    customer_last_name,
    NULLIF(customer_age, '') AS customer_age,
    customer_email,
    customer_country,
    customer_postal_code,
    customer_pet_type,
    customer_pet_name,
    customer_pet_breed,
    seller_first_name,
    seller_last_name,
    seller_email,
    seller_country,
    seller_postal_code,
    product_name,
    product_category,
    NULLIF(product_price, '') AS product_price,
    NULLIF(product_quantity, '') AS product_quantity,
    sale_date,
    NULLIF(sale_customer_id, '') AS sale_customer_id,
    NULLIF(sale_seller_id, '') AS sale_seller_id,
    NULLIF(sale_product_id, '') AS sale_product_id,
    NULLIF(sale_quantity, '') AS sale_quantity,
    NULLIF(sale_total_price, '') AS sale_total_price,
    store_name,
    store_location,
    store_city,
    store_state,
    store_country,
    store_phone,
    store_email,
    pet_category,
    NULLIF(product_weight, '') AS product_weight,
    product_color,
    product_size,
    product_brand,
    product_material,
    product_description,
    NULLIF(product_rating, '') AS product_rating,
    NULLIF(product_reviews, '') AS product_reviews,
    product_release_date,
    product_expiry_date,
    supplier_name,
    supplier_contact,
    supplier_email,
    supplier_phone,
    supplier_address,
    supplier_city,
    supplier_country
FROM export_rows
