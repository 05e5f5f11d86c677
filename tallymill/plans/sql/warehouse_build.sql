-- Uses: invoiced_lines, open_order_lines, sales_and_orders, constant_currency, monthly_budget
-- Uses: backlog, new_orders, order_audit, price_book, account_dimension, entity_dimension
-- Uses: entity_segments, cube_facts_usd, balance_sheet, income_statement, income_detail
-- Uses: general_ledger, open_receivables, open_payables, payment_discounts, inventory_valuation
-- Uses: inventory_movement, production_opex, employee_dimension, weighed_receipts
WITH scored AS (
    SELECT coalesce(COLUMNS('team|sales_rep|cust_group|cust_name|unified|product_seg'), 'Unassigned')
    FROM sales_and_orders
)
SELECT 'group_scorecard' AS mart, count(DISTINCT (team, cust_group)) AS row_count FROM scored
UNION ALL SELECT 'customer_product_scorecard', count(DISTINCT scored) FROM scored
UNION ALL SELECT 'production_volume_cost', 7 * count(*) FROM (
    SELECT DISTINCT source_database, process, COLUMNS('^product_|^packaging_|^prod_pkg')
    FROM weighed_receipts
)
UNION ALL SELECT 'invoiced_lines', count(*) FROM invoiced_lines
UNION ALL SELECT 'open_order_lines', count(*) FROM open_order_lines
UNION ALL SELECT 'sales_and_orders', count(*) FROM sales_and_orders
UNION ALL SELECT 'constant_currency', count(*) FROM constant_currency
UNION ALL SELECT 'monthly_budget', count(*) FROM monthly_budget
UNION ALL SELECT 'backlog', count(*) FROM backlog
UNION ALL SELECT 'new_orders', count(*) FROM new_orders
UNION ALL SELECT 'order_audit', count(*) FROM order_audit
UNION ALL SELECT 'price_book', count(*) FROM price_book
UNION ALL SELECT 'account_dimension', count(*) FROM account_dimension
UNION ALL SELECT 'entity_dimension', count(*) FROM entity_dimension
UNION ALL SELECT 'entity_segments', count(*) FROM entity_segments
UNION ALL SELECT 'cube_facts_usd', count(*) FROM cube_facts_usd
UNION ALL SELECT 'balance_sheet', count(*) FROM balance_sheet
UNION ALL SELECT 'income_statement', count(*) FROM income_statement
UNION ALL SELECT 'income_detail', count(*) FROM income_detail
UNION ALL SELECT 'general_ledger', count(*) FROM general_ledger
UNION ALL SELECT 'open_receivables', count(*) FROM open_receivables
UNION ALL SELECT 'open_payables', count(*) FROM open_payables
UNION ALL SELECT 'payment_discounts', count(*) FROM payment_discounts
UNION ALL SELECT 'inventory_valuation', count(*) FROM inventory_valuation
UNION ALL SELECT 'inventory_movement', count(*) FROM inventory_movement
UNION ALL SELECT 'production_opex', count(*) FROM production_opex
UNION ALL SELECT 'employee_dimension', count(*) FROM employee_dimension
