-- The records of the newest snapshots, with each field as it is, as text, as a number and as a date.
-- Uses: newest_snapshots, landed_records
SELECT
    table_name,
    source_database,
    file_path,
    field,
    map(map_keys(field), [nullif(trim(v, ' '), '') FOR v IN map_values(field)]) AS texts,
    map(
        map_keys(field),
        [nullif(regexp_extract(v, '^ *([+-]?\d*\.?\d*) *$', 1), '') FOR v IN map_values(field)]
    ) AS numbers,
    map(
        map_keys(field),
        [
            try_strptime(
                regexp_extract(v, '^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)\.\d{7}$', 1),
                '%Y-%m-%d %H:%M:%S'
            )::DATE
            FOR v IN map_values(field)
        ]
    ) AS dates
FROM newest_snapshots JOIN landed_records USING (file_path)
