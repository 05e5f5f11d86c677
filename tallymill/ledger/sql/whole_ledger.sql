-- The general ledger of all periods.
-- Uses: ledger_accounts, named_journals
WITH party_names AS (
    SELECT
        source_database,
        journal_number,
        min(party_name) FILTER (doc_type = 'INVOICE' AND party_type = 'CUSTOMER') AS customer,
        min(party_name) FILTER (doc_type = 'VOUCHER' AND party_type = 'SUPPLIER') AS supplier
    FROM doc_headers JOIN parties USING (source_database, party_key)
    GROUP BY ALL
)
SELECT
    l.source_database, l.origin, l.journal_number, seq_number, l.gl_acct_ptr, l.year_period,
    h.year_period AS posting_period,
    make_date(posting_period // 100, posting_period % 100, 1) AS period_start,
    last_day(period_start) AS period_end,
    'Q' || quarter(period_start) AS quarter,
    'H' || ((month(period_start) + 5) // 6) AS half,
    account_num, account_type, group_account, cost_center, section, center_function,
    CASE upper(trim(credit_debit, ' ')) WHEN 'DR' THEN amount WHEN 'CR' THEN -amount END
        AS signed_amount,
    signed_amount / IF(l.source_database IN ('US', 'HK'), 1, nullif(r.factor, 0)) AS amount_usd,
    counterparty,
    CASE h.origin WHEN 'I/N' THEN n.customer WHEN 'A/P' THEN n.supplier END AS party_name
FROM journal_lines l
JOIN ledger_accounts a USING (source_database, gl_acct_ptr)
LEFT JOIN named_journals h
    ON h.source_database = l.source_database AND h.origin = l.origin
    AND h.journal_number = l.journal_number
    AND h.year_period // 100 = l.year_period // 100 AND h.year_period % 100 BETWEEN 1 AND 12
LEFT JOIN party_names n ON n.source_database = l.source_database AND n.journal_number = l.journal_number
LEFT JOIN lookups s ON s.list_name = 'source' AND s.source_database = l.source_database
LEFT JOIN lookups r
    ON r.list_name = IF(account_type IN ('AS', 'LI', 'EQ'), 'spot_rate', 'avg_rate')
    AND r.code = s.category AND r.year_period = h.year_period
WHERE account_type != 'ST'
