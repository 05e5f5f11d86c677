-- Uses: aged_items
SELECT
    ledger,
    source_database,
    rank() OVER (items ORDER BY coalesce(a.days_overdue, 0) DESC) AS position,
    doc_num, party_code, party_name, due_date,
    coalesce(a.days_overdue, 0) AS days_overdue,
    bucket,
    coalesce(a.open_usd, 0) AS open_usd,
    coalesce(sum(a.open_usd) OVER items, 0) AS source_total
FROM aged_items a
WINDOW items AS (PARTITION BY ledger, source_database)
