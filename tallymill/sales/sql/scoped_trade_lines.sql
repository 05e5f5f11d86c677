-- Uses: matched_trade_lines
SELECT
    source_database, doc_type, doc_num, seq_num, order_num, order_date, cust_code, cust_name,
    cust_group, sales_rep, product_code, product_name, prod_pkg_code, country_name, division, segment
FROM matched_trade_lines
