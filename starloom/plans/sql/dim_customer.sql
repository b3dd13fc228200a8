-- First raw row per (file, integer customer id), keyed by file then id.
SELECT
    CAST(row_number() OVER (ORDER BY source_file, source_customer_id) AS INTEGER) AS customer_key,
    source_file, source_customer_id, first_name, last_name, age, email, country,
    postal_code, pet_type, pet_name, pet_breed
FROM (
    SELECT
        source_file,
        CAST(sale_customer_id AS INTEGER) AS source_customer_id,
        customer_first_name AS first_name,
        customer_last_name AS last_name,
        CAST(customer_age AS INTEGER) AS age,
        customer_email AS email,
        customer_country AS country,
        customer_postal_code AS postal_code,
        customer_pet_type AS pet_type,
        customer_pet_name AS pet_name,
        customer_pet_breed AS pet_breed,
        row_number() OVER (
            PARTITION BY source_file, CAST(sale_customer_id AS INTEGER)
            ORDER BY raw_row_id
        ) AS rn
    FROM raw
    WHERE sale_customer_id <> ''
)
WHERE rn = 1
