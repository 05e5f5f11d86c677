-- Uses: ledger_accounts, latest_rates
SELECT
    h.source_database, h.doc_num, h.ref_type, party_code, party_name, h.currency, i.due_date,
    (DATE '2026-08-14' - i.due_date)::INT AS days_overdue,
    CASE
        WHEN days_overdue > 90 THEN 'LATE_OVER_90'
        WHEN days_overdue > 60 THEN 'LATE_90'
        WHEN days_overdue > 30 THEN 'LATE_60'
        WHEN days_overdue >= 0 THEN 'LATE_30'
        WHEN days_overdue >= -30 THEN 'DUE_SOON'
        WHEN days_overdue < -30 THEN 'DUE_LATER'
    END AS bucket,
    IF(h.ref_type IN ('CM', 'CA'), -h.open_amount, h.open_amount) AS open_signed,
    open_signed::DOUBLE * h.currency_rate AS open_local,
    IF(h.source_database || h.currency IN ('EUEUR', 'CNRMB'), r.latest, 1) AS rate,
    IF(h.ref_type IN ('CM', 'CA'), -h.amount, h.amount) / nullif(rate, 0) AS amount_usd,
    open_signed / nullif(rate, 0) AS open_usd
FROM doc_headers h
JOIN ledger_accounts USING (source_database, gl_acct_ptr)
JOIN parties p ON p.source_database = h.source_database AND p.party_key = h.party_key
ANTI JOIN lookups x
    ON x.list_name = 'excluded_customer' AND x.source_database = h.source_database
    AND x.code = party_code
LEFT JOIN doc_headers i
    ON i.doc_type = 'INVOICE' AND i.source_database = h.source_database
    AND i.doc_num = h.invoice_num AND i.ref_type = h.ref_type
LEFT JOIN latest_rates r (list, code, latest) ON r.list = 'spot_rate' AND r.code = h.currency
WHERE h.doc_type = 'RECEIVABLE' AND party_type = 'CUSTOMER'
    AND h.open_amount != 0 AND h.year_period // 100 > 2013
