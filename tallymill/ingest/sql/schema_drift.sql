-- Uses: newest_snapshots
WITH names AS (SELECT DISTINCT table_name, unnest(header) AS column_name FROM newest_snapshots)
SELECT
    table_name,
    source_database,
    column_name,
    IF(list_contains(header, column_name), 'EXTRA', 'MISSING') AS drift
FROM newest_snapshots JOIN names USING (table_name)
WHERE file_path IS NOT NULL
QUALIFY NOT bool_and(list_contains(header, column_name)) OVER (PARTITION BY table_name, column_name)
