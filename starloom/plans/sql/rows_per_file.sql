-- Raw rows loaded per source file.
SELECT source_file, CAST(count(*) AS BIGINT) AS rows_loaded
FROM raw
GROUP BY source_file
ORDER BY source_file
