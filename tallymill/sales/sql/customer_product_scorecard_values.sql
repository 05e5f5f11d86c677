-- The measures of customer_product_scorecard, one row each.
-- Uses: scorecard_cells
SELECT
    * EXCLUDE (cell, rev, kg, profit),
    unnest(['rev_', 'kg_', 'profit_', 'margin_']) || cell AS measure,
    unnest([rev, kg, profit, IF(abs(rev) > 0.000001, profit / rev, 0)]) AS value
FROM scorecard_cells
