-- Uses: aging_detail, inventory_drilldown, inventory_by_warehouse, movement_report
WITH written (report, source_database) AS (
    SELECT 'aging_detail', source_database FROM aging_detail
    UNION ALL
    SELECT 'inventory_drilldown', source_database FROM inventory_drilldown
    UNION ALL
    SELECT 'inventory_by_warehouse', source_database FROM inventory_by_warehouse
    UNION ALL
    SELECT 'movement_report', source_database FROM movement_report
)
SELECT report, source_database, count(*) AS row_count FROM written GROUP BY ALL
