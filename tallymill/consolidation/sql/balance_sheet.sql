-- Uses: statement_facts
SELECT
    entity_id, account_id, scenario_id, time_period,
    max(entity_name) AS entity_code,
    max(currency) AS currency,
    account_code, bs_section, id_path,
    sum(amount_usd) AS amount
FROM statement_facts
WHERE statement_type = 'BS'
GROUP BY ALL
