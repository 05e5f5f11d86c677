-- Every CSV record with its first line, and its unquoted values by position (fields) and by header name (field).
-- Uses: landed_files
WITH split AS (
    SELECT
        file_path,
        header,
        2 + coalesce(sum(len(string_split(record_text, chr(10)))) OVER (
            PARTITION BY file_path ORDER BY record_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ), 0)::BIGINT AS line_number,
        [
            nullif(IF(raw LIKE '"%"', replace(raw[2:-2], '\"', '"'), raw), '')
            FOR raw IN regexp_extract_all(
                record_text || separator,
                '("(?:[^"\\]|\\.)*"|[^' || separator || ']*)' || separator,
                1
            )
        ] AS fields
    FROM export_records JOIN landed_files USING (file_path)
    WHERE record_text IS NOT NULL
)
SELECT
    file_path,
    line_number,
    fields,
    map_from_entries(
        [(name, fields[list_position(header, name)]) FOR name IN list_distinct(header)]
    ) AS field
FROM split
