-- Uses: raw_cube_facts
SELECT * REPLACE (
    entity_id::BIGINT AS entity_id,
    scenario_id::BIGINT AS scenario_id,
    account_id::BIGINT AS account_id,
    district_id::BIGINT AS district_id,
    cost_center_id::BIGINT AS cost_center_id,
    nullif(nullif(trim(ic, ' '), ''), 'None') AS ic,
    amount::DOUBLE AS amount,
    strptime(update_time, '%m/%d/%Y %I:%M:%S %p') AS update_time
)
FROM raw_cube_facts
