-- Uses: stage_cash_receipts
SELECT
    r.source_database, party_code AS cust_code, party_name AS cust_name, t.label AS terms,
    r.year_period, ref_num, ref_type, payment_method, payment_date, discount_amt
FROM stage_cash_receipts r
LEFT JOIN parties p
    ON party_type = 'CUSTOMER' AND p.source_database = r.source_database AND party_key = cust_key
LEFT JOIN lookups t
    ON t.list_name = 'terms' AND t.source_database = r.source_database AND t.code = default_terms
WHERE discount_amt != 0
