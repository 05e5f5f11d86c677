-- Uses: valued_order_lines
SELECT
    source_database, order_num, seq_num,
    try_strptime(regexp_extract(created_date_time, '^ *(\d{10}:\d\d:\d\d) *$', 1), '%Y%m%d%H:%M:%S')
        AS created_ts,
    remark, sales_rep, cust_code, cust_name, product_code, product_name, order_date, ship_date,
    revenue, kg
FROM valued_order_lines
WHERE is_open AND created_ts >= TIMESTAMP '2026-08-13 15:00:00'
