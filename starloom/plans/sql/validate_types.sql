-- Values of the typed export columns that are not blank yet do not parse.
SELECT 'id' AS column_name, CAST(count(*) FILTER (WHERE id <> '' AND NOT (regexp_full_match(id, '[+-]?[0-9]+') AND TRY_CAST(id AS INTEGER) IS NOT NULL)) AS BIGINT) AS bad_values FROM raw
UNION ALL
SELECT 'customer_age' AS column_name, CAST(count(*) FILTER (WHERE customer_age <> '' AND NOT (regexp_full_match(customer_age, '[+-]?[0-9]+') AND TRY_CAST(customer_age AS INTEGER) IS NOT NULL)) AS BIGINT) AS bad_values FROM raw
UNION ALL
SELECT 'product_quantity' AS column_name, CAST(count(*) FILTER (WHERE product_quantity <> '' AND NOT (regexp_full_match(product_quantity, '[+-]?[0-9]+') AND TRY_CAST(product_quantity AS INTEGER) IS NOT NULL)) AS BIGINT) AS bad_values FROM raw
UNION ALL
SELECT 'sale_customer_id' AS column_name, CAST(count(*) FILTER (WHERE sale_customer_id <> '' AND NOT (regexp_full_match(sale_customer_id, '[+-]?[0-9]+') AND TRY_CAST(sale_customer_id AS INTEGER) IS NOT NULL)) AS BIGINT) AS bad_values FROM raw
UNION ALL
SELECT 'sale_seller_id' AS column_name, CAST(count(*) FILTER (WHERE sale_seller_id <> '' AND NOT (regexp_full_match(sale_seller_id, '[+-]?[0-9]+') AND TRY_CAST(sale_seller_id AS INTEGER) IS NOT NULL)) AS BIGINT) AS bad_values FROM raw
UNION ALL
SELECT 'sale_product_id' AS column_name, CAST(count(*) FILTER (WHERE sale_product_id <> '' AND NOT (regexp_full_match(sale_product_id, '[+-]?[0-9]+') AND TRY_CAST(sale_product_id AS INTEGER) IS NOT NULL)) AS BIGINT) AS bad_values FROM raw
UNION ALL
SELECT 'sale_quantity' AS column_name, CAST(count(*) FILTER (WHERE sale_quantity <> '' AND NOT (regexp_full_match(sale_quantity, '[+-]?[0-9]+') AND TRY_CAST(sale_quantity AS INTEGER) IS NOT NULL)) AS BIGINT) AS bad_values FROM raw
UNION ALL
SELECT 'product_reviews' AS column_name, CAST(count(*) FILTER (WHERE product_reviews <> '' AND NOT (regexp_full_match(product_reviews, '[+-]?[0-9]+') AND TRY_CAST(product_reviews AS INTEGER) IS NOT NULL)) AS BIGINT) AS bad_values FROM raw
UNION ALL
SELECT 'product_price', CAST(count(*) FILTER (WHERE product_price <> '' AND NOT (regexp_full_match(product_price, '[+-]?[0-9]+([.][0-9]+)?') AND TRY_CAST(product_price AS DECIMAL(12, 2)) IS NOT NULL)) AS BIGINT) FROM raw
UNION ALL
SELECT 'sale_total_price', CAST(count(*) FILTER (WHERE sale_total_price <> '' AND NOT (regexp_full_match(sale_total_price, '[+-]?[0-9]+([.][0-9]+)?') AND TRY_CAST(sale_total_price AS DECIMAL(12, 2)) IS NOT NULL)) AS BIGINT) FROM raw
UNION ALL
SELECT 'product_weight', CAST(count(*) FILTER (WHERE product_weight <> '' AND NOT (regexp_full_match(product_weight, '[+-]?[0-9]+([.][0-9]+)?') AND TRY_CAST(product_weight AS DECIMAL(10, 2)) IS NOT NULL)) AS BIGINT) FROM raw
UNION ALL
SELECT 'product_rating', CAST(count(*) FILTER (WHERE product_rating <> '' AND NOT (regexp_full_match(product_rating, '[+-]?[0-9]+([.][0-9]+)?') AND TRY_CAST(product_rating AS DECIMAL(3, 1)) IS NOT NULL)) AS BIGINT) FROM raw
UNION ALL
SELECT 'sale_date', CAST(count(*) FILTER (WHERE sale_date <> '' AND NOT (regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(sale_date, '%m/%d/%Y') IS NOT NULL)) AS BIGINT) FROM raw
UNION ALL
SELECT 'product_release_date', CAST(count(*) FILTER (WHERE product_release_date <> '' AND NOT (regexp_full_match(product_release_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(product_release_date, '%m/%d/%Y') IS NOT NULL)) AS BIGINT) FROM raw
UNION ALL
SELECT 'product_expiry_date', CAST(count(*) FILTER (WHERE product_expiry_date <> '' AND NOT (regexp_full_match(product_expiry_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(product_expiry_date, '%m/%d/%Y') IS NOT NULL)) AS BIGINT) FROM raw
