-- Distinct non-blank product categories keyed in binary name order.
SELECT
    CAST(row_number() OVER (ORDER BY category_name) AS INTEGER) AS product_category_key,
    category_name
FROM (SELECT DISTINCT product_category AS category_name FROM raw WHERE product_category <> '')
