-- over: stored
-- Quality check dim_store_business_key_duplicates on the stored warehouse.
SELECT
    'dim_store_business_key_duplicates' AS check_name,
    CASE WHEN count(*) = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
    'duplicate_keys=' || count(*) AS details
FROM (SELECT store_natural_key FROM dim_store GROUP BY 1 HAVING count(*) > 1)
