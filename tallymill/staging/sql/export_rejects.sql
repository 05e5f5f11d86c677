-- Holds every field of every record against its declared type. No export is large enough to be restored in parts.
-- Reads: erp_records as export_records
-- Uses: newest_snapshots, landed_records
WITH records AS (
    SELECT table_name, source_database, file_path, NULL::VARCHAR AS part, line_number, header, fields, field
    FROM newest_snapshots JOIN landed_records USING (file_path)
),
declared AS (
    SELECT
        records.* EXCLUDE (header, fields, field), header_name, data_type,
        field[header_name] AS value,
        upper(trim(value, ' ')) AS word,
        regexp_extract_all(data_type, '\d+')::INT[] AS digits
    FROM records JOIN erp_columns USING (table_name)
)
SELECT * EXCLUDE (header_name, data_type, value, word, digits), 'BAD_VALUE' AS flaw, header_name, data_type, value
FROM declared
WHERE word != '' AND NOT CASE
    WHEN data_type LIKE 'decimal(%' THEN regexp_full_match(word, '[+-]?(\d+\.?\d*|\.\d+)')
        AND abs(round(try_cast(word AS DOUBLE), digits[2])) < 10 ** (digits[1] - digits[2])
    WHEN data_type IN ('date', 'time') THEN regexp_full_match(value, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{7}')
        AND try_strptime(value[:19], '%Y-%m-%d %H:%M:%S') IS NOT NULL
    WHEN data_type = 'packed_time' THEN regexp_full_match(value, '\d{10}:\d\d:\d\d')
        AND try_strptime(value, '%Y%m%d%H:%M:%S') IS NOT NULL
    WHEN data_type = 'flag_true_false' THEN word IN ('TRUE', 'FALSE')
    WHEN data_type = 'flag_yes_no' THEN word IN ('YES', 'NO')
    WHEN data_type = 'flag_any' THEN word IN ('YES', 'Y', 'TRUE', 'T', '1', 'NO', 'N', 'FALSE', 'F', '0')
    ELSE true
END
UNION ALL
SELECT * EXCLUDE (header, fields, field), IF(len(fields) < len(header), 'SHORT_RECORD', 'LONG_RECORD'), NULL, NULL, NULL
FROM records WHERE len(fields) != len(header)
