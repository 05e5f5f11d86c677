-- Uses: balance_sheet, income_statement, entity_segments
WITH lines AS (
    SELECT *, false AS is_income FROM balance_sheet
    UNION ALL BY NAME
    SELECT *, true AS is_income FROM income_statement
)
SELECT
    segment, scenario_id, time_period,
    sum(IF(bs_section = 'Assets', amount, 0)) AS assets,
    sum(IF(bs_section = 'Liab_and_Equity', amount, 0)) AS liabilities_equity,
    sum(IF(is_income AND account_code LIKE '4%', amount, 0)) AS revenue,
    sum(IF(is_income, amount, 0)) AS net_income,
    count(DISTINCT entity_id) AS entity_count
FROM lines JOIN entity_segments USING (entity_id)
WHERE is_leaf
GROUP BY ALL
