-- Per source and ERP table with a folder, the CSV file to load; null if the newest hour has none.
-- Uses: landed_files
WITH entries AS (
    SELECT file_path, string_split(file_path, '/') AS part
    FROM landed_files
    WHERE file_path LIKE 'erp/%/%/%'
),
newest_hour AS (
    SELECT * FROM entries
    QUALIFY rank() OVER (
        PARTITION BY upper(part[2]), part[3] ORDER BY part[4:least(7, len(part) - 1)] DESC
    ) = 1
),
chosen AS (
    SELECT
        part[3] AS table_name,
        upper(part[2]) AS source_database,
        max(file_path) FILTER (len(part) = 8 AND file_path ILIKE '%.csv') AS file_path
    FROM newest_hour
    GROUP BY ALL
)
SELECT table_name, source_database, file_path, header
FROM chosen LEFT JOIN landed_files USING (file_path)
