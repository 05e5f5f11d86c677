-- The rows of cube_monthly_load, without the time of the load.
-- Uses: landed_records
SELECT
    field['EntityID'] AS entity_id,
    field['EntityName'] AS entity_name,
    field['Currency'] AS currency,
    field['ScenarioID'] AS scenario_id,
    field['TimePeriod'] AS time_period,
    field['AccountID'] AS account_id,
    field['FlowName'] AS flow_name,
    field['Origin'] AS origin,
    field['IC'] AS ic,
    field['DataTypeName'] AS data_type_name,
    field['DistrictID'] AS district_id,
    field['CostCenterID'] AS cost_center_id,
    field['Amount'] AS amount,
    field['UpdateTime'] AS update_time,
    file_path AS source_file
FROM landed_records
WHERE regexp_full_match(file_path, 'cube/facts_[^/]*\.csv')
