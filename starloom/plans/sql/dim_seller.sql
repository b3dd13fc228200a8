-- First raw row per (file, integer seller id), keyed by file then id.
SELECT
    CAST(row_number() OVER (ORDER BY source_file, source_seller_id) AS INTEGER) AS seller_key,
    source_file, source_seller_id, first_name, last_name, email, country, postal_code
FROM (
    SELECT
        source_file,
        CAST(sale_seller_id AS INTEGER) AS source_seller_id,
        seller_first_name AS first_name,
        seller_last_name AS last_name,
        seller_email AS email,
        seller_country AS country,
        seller_postal_code AS postal_code,
        row_number() OVER (
            PARTITION BY source_file, CAST(sale_seller_id AS INTEGER)
            ORDER BY raw_row_id
        ) AS rn
    FROM raw
    WHERE sale_seller_id <> ''
)
WHERE rn = 1
