-- The rows of erp_snapshot_load, without the time of the load.
-- Uses: erp_records
SELECT
    source_database,
    field['System-ID'] AS system_id,
    field['Cust-key'] AS cust_key,
    field['Ref-Num'] AS ref_num,
    field['Ref-type'] AS ref_type,
    field['Payment-date'] AS payment_date,
    field['Payment-Amount'] AS payment_amount,
    field['Discount-amt'] AS discount_amt,
    field['Write-off-remark'] AS write_off_remark,
    field['Payment-Method'] AS payment_method,
    field['Posted-to-GL'] AS posted_to_gl,
    field['Year-Period'] AS year_period,
    field['Spare-Char-1'] AS spare_char_1,
    file_path AS source_file_path
FROM erp_records
WHERE table_name = 'ARCASH'
