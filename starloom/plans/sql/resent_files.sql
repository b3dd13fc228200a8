-- Files whose records all equal those of a file received before.
SELECT source_file, original_file, record_count
FROM (
    SELECT
        file_name AS source_file,
        first_value(file_name) OVER (PARTITION BY body ORDER BY received_at NULLS LAST, file_name) AS original_file,
        record_count
    FROM (
        SELECT file_name, count(*) AS record_count, list(to_json(record) ORDER BY record_no) AS body
        FROM (SELECT file_name, record_no, (SELECT x FROM (SELECT e.* EXCLUDE (file_name)) x) AS record FROM export_rows e)
        WHERE lower(file_name) LIKE '%.csv'
        GROUP BY file_name
    )
    LEFT JOIN export_files USING (file_name)
)
WHERE source_file <> original_file
