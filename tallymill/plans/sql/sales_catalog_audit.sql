-- Spells out every combination of matches of every line, and sees how far the best one gets.
WITH lines AS (SELECT row_number() OVER () AS line, * FROM trade_lines WHERE doc_type = 'INVOICE'),
combinations AS (
    SELECT
        l.source_database, l.doc_num, line,
        CASE
            WHEN h.doc_num IS NULL THEN 1
            WHEN o.doc_num IS NULL THEN 2
            WHEN c.party_key IS NULL THEN 3
            WHEN p.product_key IS NULL THEN 4
            WHEN k.code IS NULL THEN 5
            WHEN n.code IS NULL THEN 6
            WHEN division.code IS NULL OR class.code IS NULL THEN 7
            WHEN coalesce(h.cancelled, true) THEN 8
            WHEN coalesce(h.year_period, 0) < 200801 THEN 9
            ELSE 10
        END AS step
    FROM lines l
    LEFT JOIN doc_headers h ON h.doc_type = 'INVOICE' AND h.source_database = l.source_database AND h.doc_num = l.doc_num
    LEFT JOIN doc_headers o ON o.doc_type = 'ORDER' AND o.source_database = l.source_database AND o.doc_num = h.order_num
    LEFT JOIN parties c
        ON c.party_type = 'CUSTOMER' AND c.source_database = l.source_database AND c.party_key = h.party_key
    LEFT JOIN products p ON p.source_database = l.source_database AND p.product_key = l.product_key
    LEFT JOIN lookups k ON k.list_name = 'packaging' AND k.source_database = l.source_database AND k.code = packaging_code
    LEFT JOIN lookups n ON n.list_name = 'country' AND n.source_database = l.source_database AND n.code = h.shipto_country
    LEFT JOIN lookups division ON division.list_name = 'sales_division' AND division.code = upper(c.cust_division)
    LEFT JOIN lookups class ON class.list_name = 'sales_class' AND class.code = upper(p.product_class)
),
outcomes AS (
    SELECT
        source_database, doc_num,
        count(*) FILTER (step = 10) AS copies,
        [
            'NO_HEADER', 'NO_ORDER', 'NO_CUSTOMER', 'NO_PRODUCT', 'NO_PACKAGING', 'NO_COUNTRY', 'OUT_OF_SCOPE',
            'CANCELLED', 'BAD_PERIOD', IF(copies = 1, 'KEPT', 'MULTIPLIED')
        ][max(step)] AS outcome
    FROM combinations
    GROUP BY source_database, doc_num, line
)
SELECT source_database, doc_num, outcome, count(*) AS line_count, sum(copies)::BIGINT AS mart_rows
FROM outcomes
GROUP BY ALL
