-- First raw row per store content hash across files, keyed in hash order.
SELECT
    CAST(row_number() OVER (ORDER BY store_natural_key) AS INTEGER) AS store_key,
    store_natural_key, store_name, location, city, state, country, phone, email
FROM (
    SELECT * FROM (
        SELECT
            md5(concat_ws('|',
                coalesce(store_name, ''), coalesce(store_location, ''), coalesce(store_city, ''),
                coalesce(store_state, ''), coalesce(store_country, ''), coalesce(store_phone, ''),
                coalesce(store_email, ''))) AS store_natural_key,
            store_name,
            store_location AS location,
            store_city AS city,
            store_state AS state,
            store_country AS country,
            store_phone AS phone,
            store_email AS email,
            raw_row_id
        FROM raw
    )
    QUALIFY row_number() OVER (PARTITION BY store_natural_key ORDER BY raw_row_id) = 1
)
