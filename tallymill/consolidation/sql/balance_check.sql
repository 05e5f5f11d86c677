-- Uses: balance_sheet
SELECT
    entity_id, scenario_id, time_period,
    sum(IF(bs_section = 'Assets', amount, 0)) AS assets,
    sum(IF(bs_section = 'Liab_and_Equity', amount, 0)) AS liabilities_equity,
    count(*) AS account_count,
    round(abs(assets - liabilities_equity), 6) <= 1 AS is_balanced
FROM balance_sheet
GROUP BY entity_id, scenario_id, time_period
