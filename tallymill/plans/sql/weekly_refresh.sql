-- Uses: volume_matrix, open_volume_matrix, volume_summary, production_cost_statement
-- Uses: production_volume_report, order_audit_report, discount_matrix, discount_detail
WITH totals (report, row_count, total) AS (
    SELECT 'volume_matrix', count(*), sum(total_kg) FROM volume_matrix
    UNION ALL
    SELECT 'open_volume_matrix', count(*), sum(kg) FROM open_volume_matrix
    UNION ALL
    SELECT 'volume_summary', count(*), sum(total_kg) FROM volume_summary
    UNION ALL
    SELECT 'production_cost_statement', count(*), sum(cy_ytd) FROM production_cost_statement
    UNION ALL
    SELECT 'production_volume_report', count(*), sum(cy_ytd) FROM production_volume_report
    UNION ALL
    SELECT 'order_audit_report', count(*), sum(revenue) FROM order_audit_report
    UNION ALL
    SELECT 'discount_matrix', count(*), sum(discount_amt) FROM discount_matrix
    UNION ALL
    SELECT 'discount_detail', count(*), sum(discount_amt) FROM discount_detail
)
SELECT report, row_count, coalesce(total, 0)::DOUBLE AS control_total FROM totals
