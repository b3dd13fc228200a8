-- Distinct non-blank pet categories keyed in binary name order.
SELECT
    CAST(row_number() OVER (ORDER BY category_name) AS INTEGER) AS pet_category_key,
    category_name
FROM (SELECT DISTINCT pet_category AS category_name FROM raw WHERE pet_category <> '')
