-- Uses: stage_customer_prices, customer_master
SELECT
    s.source_database, cust_id, cust_name, s.product_code, product_name, prod_pkg_code, currency,
    from_date, to_date, sale_um,
    breaks_price_1 AS price,
    price::DOUBLE * u.factor / IF(upper(sale_um) = 'E', nullif(sale_measure, 0), 1) AS price_per_kg,
    price_per_kg / CASE upper(currency)
        WHEN 'EUR' THEN 0.8547 WHEN 'RMB' THEN 7.1429 WHEN 'GBP' THEN 0.7874 ELSE 1
    END AS price_per_kg_usd
FROM stage_customer_prices s
LEFT JOIN customer_master c ON c.source_database = s.source_database AND c.cust_code = s.cust_id
LEFT JOIN products p ON p.source_database = s.source_database AND p.product_code = s.product_code
LEFT JOIN lookups u ON u.list_name = 'unit' AND u.code = upper(sale_um)
WHERE to_date IS NULL OR to_date >= DATE '2026-08-14'
