-- Uses: erp_records
SELECT
    source_database,
    texts['Table-Name'] AS table_name,
    texts['Field-Name'] AS field_name,
    texts['Unique-String'] AS unique_string,
    try_cast(numbers['Old-Value'] AS DECIMAL(8, 0)) AS old_value,
    texts['Update-By'] AS update_by,
    field['Update-Date-Time'] AS update_raw,
    try_strptime(regexp_extract(update_raw, '^\d{10}:\d\d:\d\d$'), '%Y%m%d%H:%M:%S') AS update_ts,
    try_strptime(regexp_extract(update_raw, '^\d{8}'), '%Y%m%d')::DATE AS update_date
FROM erp_records r
WHERE r.table_name = 'AUDIT_ORDER'
