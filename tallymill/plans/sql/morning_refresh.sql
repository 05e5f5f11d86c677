-- Uses: aging_summary, aging_detail, aging_rates_used, inventory_by_category, inventory_summary
-- Uses: inventory_drilldown, inventory_by_warehouse, implied_rates, movement_report
WITH totals (report, row_count, total) AS (
    SELECT 'aging_summary', count(*), sum(total_usd) FROM aging_summary
    UNION ALL
    SELECT 'aging_detail', count(*), sum(open_usd) FROM aging_detail
    UNION ALL
    SELECT 'aging_rates_used', count(*), sum(rate) FROM aging_rates_used
    UNION ALL
    SELECT 'inventory_by_category', count(*), sum(value_usd) FROM inventory_by_category
    UNION ALL
    SELECT 'inventory_summary', count(*), sum(value_usd) FROM inventory_summary
    UNION ALL
    SELECT 'inventory_drilldown', count(*), sum(value_usd) FROM inventory_drilldown
    UNION ALL
    SELECT 'inventory_by_warehouse', count(*), sum(value_usd) FROM inventory_by_warehouse
    UNION ALL
    SELECT 'implied_rates', count(*), sum(lot_count) FROM implied_rates
    UNION ALL
    SELECT 'movement_report', count(*), sum(net_kg) FROM movement_report
)
SELECT report, row_count, coalesce(total, 0)::DOUBLE AS control_total FROM totals
