-- Uses: aged_items
SELECT ledger, currency, round(first(rate ORDER BY coalesce(days_overdue, 0) DESC, rate), 6) AS rate
FROM aged_items
WHERE currency IN ('EUR', 'RMB', 'CLP')
GROUP BY ALL
UNION ALL
VALUES ('AR', 'USD', 1), ('AP', 'USD', 1)
