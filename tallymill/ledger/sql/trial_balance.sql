-- Uses: general_ledger
SELECT
    source_database, group_account, posting_period,
    count(*) AS line_count,
    count(*) - count(amount_usd) AS unvalued_count,
    sum(IF(signed_amount > 0, signed_amount, 0)) AS debit,
    sum(IF(signed_amount < 0, -signed_amount, 0)) AS credit,
    debit - credit AS net,
    sum(net) OVER (PARTITION BY source_database, group_account ORDER BY posting_period) AS ytd_net,
    coalesce(sum(amount_usd), 0) AS net_usd
FROM general_ledger
WHERE posting_period // 100 = 2026
GROUP BY source_database, group_account, posting_period
