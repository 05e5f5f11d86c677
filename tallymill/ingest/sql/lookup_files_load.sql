-- Uses: landed_records
SELECT
    field['PRODUCT_CODE'] AS product_code,
    field['PRODUCT_FORM'] AS product_form,
    field['DATABASE'] AS source_database
FROM landed_records
WHERE file_path = 'lists/product_form.csv'
