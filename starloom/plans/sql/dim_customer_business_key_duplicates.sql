-- over: stored
-- Quality check dim_customer_business_key_duplicates on the stored warehouse.
SELECT
    'dim_customer_business_key_duplicates' AS check_name,
    CASE WHEN count(*) = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
    'duplicate_keys=' || count(*) AS details
FROM (SELECT source_file, source_customer_id FROM dim_customer GROUP BY 1, 2 HAVING count(*) > 1)
