-- Uses: statement_facts
SELECT
    entity_id, entity_name, account_id, account_code, id_path, scenario_id, time_period,
    district_id, cost_center_id, ic, origin, data_type_name, currency, signed_usd AS amount
FROM statement_facts
WHERE statement_type = 'IS'
