-- Uses: valued_invoice_lines, stage_customer_prices
WITH lines AS (SELECT row_number() OVER () AS line, * FROM valued_invoice_lines),
prices AS (
    SELECT s.*, breaks_price_1::DOUBLE * u.factor / IF(upper(sale_um) = 'E', nullif(sale_measure, 0), 1) AS agreed
    FROM stage_customer_prices s LEFT JOIN lookups u ON u.list_name = 'unit' AND u.code = upper(sale_um)
)
SELECT
    l.source_database, doc_num, seq_num, invoice_date, cust_code, l.prod_pkg_code, l.currency, shipped_kg, price_per_kg,
    count(cust_id) OVER (PARTITION BY line) AS price_count,
    CASE price_count WHEN 0 THEN 'NONE' WHEN 1 THEN 'SINGLE' ELSE 'OVERLAP' END AS status,
    from_date AS price_from_date,
    agreed AS contract_price_per_kg,
    (price_per_kg - agreed) * shipped_kg AS billed_over
FROM lines l
LEFT JOIN prices p
    ON p.source_database = l.source_database AND cust_id = cust_code AND p.prod_pkg_code = l.prod_pkg_code
    AND upper(p.currency) = upper(l.currency)
    AND invoice_date BETWEEN coalesce(from_date, '-infinity') AND coalesce(to_date, 'infinity')
QUALIFY row_number() OVER (PARTITION BY line ORDER BY from_date DESC NULLS LAST, agreed) = 1
