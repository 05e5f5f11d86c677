-- Uses: newest_snapshots, erp_records
WITH expected AS (
    SELECT table_name, unnest(['US', 'EU', 'CN', 'HK', 'CL']) AS source_database
    FROM unnest(['ARCASH', 'CUST_PROD_PRICE', 'GL_DATA', 'AUDIT_ORDER']) AS listed (table_name)
),
counts AS (SELECT file_path, count(*) AS row_count FROM erp_records GROUP BY ALL)
SELECT
    e.table_name,
    e.source_database,
    CASE
        WHEN s.file_path IS NOT NULL THEN 'LOADED'
        WHEN s.table_name IS NOT NULL THEN 'NO_FILE'
        ELSE 'NO_FOLDER'
    END AS status,
    s.file_path,
    len(header)::INT AS column_count,
    coalesce(row_count, 0) AS row_count
FROM expected e
LEFT JOIN newest_snapshots s USING (table_name, source_database)
LEFT JOIN counts c ON c.file_path = s.file_path
