-- Uses: translated_facts
SELECT
    entity_id, scenario_id, time_period, account_id, flow_name, data_type_name, currency,
    amount, amount_usd, rate_missing
FROM translated_facts
