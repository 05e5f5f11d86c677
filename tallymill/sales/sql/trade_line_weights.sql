-- Uses: weighed_trade_lines
SELECT source_database, doc_type, doc_num, seq_num, prod_pkg_code, kg, price_per_kg
FROM weighed_trade_lines
