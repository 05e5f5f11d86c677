-- The measures of group_scorecard, one row each.
-- Uses: scorecard_cells
SELECT
    team,
    cust_group,
    unnest(['rev_', 'kg_', 'profit_', 'margin_']) || cell AS measure,
    unnest([rev, kg, profit, IF(abs(rev) > 0.000001, profit / rev, 0)]) AS value
FROM (SELECT team, cust_group, cell, sum(COLUMNS('^(rev|kg|profit)$')) FROM scorecard_cells GROUP BY ALL)
