-- Uses: income_statement
SELECT entity_id, account_id, scenario_id, time_period, ytd_amount, amount FROM income_statement
