-- Every landed file or empty folder, with the names in its header.
SELECT
    file_path,
    IF(file_path LIKE 'erp/%', chr(1), ',') AS separator,
    string_split(ltrim(arg_min(header_text, record_id), chr(65279)), separator) AS header
FROM export_records
GROUP BY file_path
