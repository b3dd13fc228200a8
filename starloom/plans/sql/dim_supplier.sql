-- First raw row per supplier content hash across files, keyed in hash order.
SELECT
    CAST(row_number() OVER (ORDER BY supplier_natural_key) AS INTEGER) AS supplier_key,
    supplier_natural_key, supplier_name, contact_name, email, phone, address, city, country
FROM (
    SELECT * FROM (
        SELECT
            md5(concat_ws('|',
                coalesce(supplier_name, ''), coalesce(supplier_contact, ''), coalesce(supplier_email, ''),
                coalesce(supplier_phone, ''), coalesce(supplier_address, ''), coalesce(supplier_city, ''),
                coalesce(supplier_country, ''))) AS supplier_natural_key,
            supplier_name,
            supplier_contact AS contact_name,
            supplier_email AS email,
            supplier_phone AS phone,
            supplier_address AS address,
            supplier_city AS city,
            supplier_country AS country,
            raw_row_id
        FROM raw
    )
    QUALIFY row_number() OVER (PARTITION BY supplier_natural_key ORDER BY raw_row_id) = 1
)
