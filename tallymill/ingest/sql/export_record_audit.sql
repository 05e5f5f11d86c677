-- An archived record is whole, so it has no quote that never closes.
-- Uses: newest_snapshots, landed_records
SELECT
    table_name, source_database, file_path,
    count(fields) AS record_count,
    count(*) FILTER (contains(array_to_string(fields, ''), chr(10))) AS multiline_count,
    count(*) FILTER (len(fields) < len(header)) AS short_count,
    count(*) FILTER (len(fields) > len(header)) AS long_count,
    0 AS unclosed_count
FROM newest_snapshots LEFT JOIN landed_records USING (file_path)
WHERE file_path IS NOT NULL
GROUP BY ALL
