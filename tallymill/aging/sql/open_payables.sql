-- Uses: ledger_accounts, latest_rates
SELECT
    h.source_database, h.doc_num, ref_type, party_code, party_name, currency, due_date,
    (DATE '2026-08-14' - due_date)::INT AS days_overdue,
    CASE
        WHEN days_overdue > 90 THEN 'LATE_OVER_90'
        WHEN days_overdue > 60 THEN 'LATE_90'
        WHEN days_overdue > 30 THEN 'LATE_60'
        WHEN days_overdue > 0 THEN 'LATE_30'
        WHEN days_overdue >= -30 THEN 'DUE_SOON'
        WHEN days_overdue < -30 THEN 'DUE_LATER'
    END AS bucket,
    IF(ref_type = 'DM', -open_amount, open_amount) AS open_signed,
    open_signed::DOUBLE * currency_rate AS open_local,
    IF(currency IN ('EUR', 'RMB', 'CLP'), r.latest, 1) AS rate,
    IF(ref_type = 'DM', -amount, amount) / nullif(rate, 0) AS amount_usd,
    open_signed / nullif(rate, 0) AS open_usd
FROM doc_headers h
JOIN ledger_accounts USING (source_database, gl_acct_ptr)
JOIN parties p ON p.source_database = h.source_database AND p.party_key = h.party_key
ANTI JOIN lookups x
    ON x.list_name = 'excluded_supplier' AND x.source_database = h.source_database
    AND x.code = party_code
LEFT JOIN latest_rates r (list, code, latest) ON r.list = 'spot_rate' AND r.code = currency
WHERE doc_type = 'VOUCHER' AND party_type = 'SUPPLIER'
    AND open_amount != 0 AND NOT closed AND inv_status != 'VOIDED'
