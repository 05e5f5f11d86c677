-- Uses: valued_order_lines
SELECT source_database, created_by, created_date, cust_name, order_num, seq_num, revenue, kg
FROM valued_order_lines
WHERE created_date >= DATE '2026-08-07'
