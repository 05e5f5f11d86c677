-- Uses: stage_cash_receipts, stage_customer_prices, stage_order_changes, stage_cube_facts
-- Uses: period_balances, international_employees
WITH filled AS (
    SELECT 'stage_cash_receipts' AS staged, count(*) AS row_count, count(COLUMNS(*))
    FROM stage_cash_receipts
    UNION ALL BY NAME
    SELECT 'stage_customer_prices' AS staged, count(*) AS row_count, count(COLUMNS(*))
    FROM stage_customer_prices
    UNION ALL BY NAME
    SELECT 'stage_order_changes' AS staged, count(*) AS row_count, count(COLUMNS(*))
    FROM stage_order_changes
    UNION ALL BY NAME
    SELECT 'stage_cube_facts' AS staged, count(*) AS row_count, count(COLUMNS(*))
    FROM stage_cube_facts
    UNION ALL BY NAME
    SELECT 'period_balances' AS staged, count(*) AS row_count, count(COLUMNS(*))
    FROM period_balances
    UNION ALL BY NAME
    SELECT 'international_employees' AS staged, count(*) AS row_count, count(COLUMNS(*))
    FROM international_employees
)
SELECT staged AS table_name, column_name, row_count, row_count - not_null AS null_count
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (staged, row_count)) INTO NAME column_name VALUE not_null)
