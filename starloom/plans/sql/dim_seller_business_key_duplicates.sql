-- over: stored
-- Quality check dim_seller_business_key_duplicates on the stored warehouse.
SELECT
    'dim_seller_business_key_duplicates' AS check_name,
    CASE WHEN count(*) = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
    'duplicate_keys=' || count(*) AS details
FROM (SELECT source_file, source_seller_id FROM dim_seller GROUP BY 1, 2 HAVING count(*) > 1)
