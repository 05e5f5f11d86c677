-- Uses: whole_ledger
SELECT
    l.source_database,
    journal_number,
    max(a.label) AS process,
    sum(amount_usd) AS variance_usd,
    count(*) AS line_count
FROM whole_ledger l JOIN lookups a ON a.list_name = 'absorption_account' AND a.code = account_num
WHERE l.year_period >= 202501
GROUP BY ALL
