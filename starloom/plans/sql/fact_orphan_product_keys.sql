-- over: stored
-- Quality check fact_orphan_product_keys on the stored warehouse.
SELECT
    'fact_orphan_product_keys' AS check_name,
    CASE WHEN count(*) = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
    'orphans=' || count(*) AS details
FROM fact_sales f WHERE NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.product_key = f.product_key)
