-- Store and supplier content-hash keys of every raw row.
SELECT
    raw_row_id,
    md5(concat_ws('|',
        coalesce(store_name, ''), coalesce(store_location, ''), coalesce(store_city, ''),
        coalesce(store_state, ''), coalesce(store_country, ''), coalesce(store_phone, ''),
        coalesce(store_email, ''))) AS store_natural_key,
    md5(concat_ws('|',
        coalesce(supplier_name, ''), coalesce(supplier_contact, ''), coalesce(supplier_email, ''),
        coalesce(supplier_phone, ''), coalesce(supplier_address, ''), coalesce(supplier_city, ''),
        coalesce(supplier_country, ''))) AS supplier_natural_key
FROM raw
