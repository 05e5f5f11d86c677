-- Uses: erp_records
SELECT
    source_database,
    try_cast(numbers['Cust-key'] AS BIGINT) AS cust_key,
    texts['Ref-Num'] AS ref_num,
    texts['Ref-type'] AS ref_type,
    dates['Payment-date'] AS payment_date,
    try_cast(numbers['Payment-Amount'] AS DECIMAL(38, 2)) AS payment_amount,
    try_cast(numbers['Discount-amt'] AS DECIMAL(38, 2)) AS discount_amt,
    texts['Write-off-remark'] AS write_off_remark,
    texts['Payment-Method'] AS payment_method,
    CASE upper(texts['Posted-to-GL']) WHEN 'TRUE' THEN true WHEN 'FALSE' THEN false END
        AS posted_to_gl,
    try_cast(numbers['Year-Period'] AS INT) AS year_period
FROM erp_records
WHERE table_name = 'ARCASH'
