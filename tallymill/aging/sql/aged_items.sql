-- The open items of both ledgers.
-- Uses: open_receivables, open_payables
SELECT 'AR' AS ledger, * FROM open_receivables
UNION ALL
SELECT 'AP', * FROM open_payables
