-- Uses: production_opex
WITH costs AS (
    SELECT *, IF(category IN ('VARIABLE', 'FIXED'), 'OVERHEAD', category) AS section
    FROM production_opex
    WHERE category IN ('VARIABLE', 'FIXED', 'ABSORPTION')
        OR (category = 'MATERIAL' AND (process = 'SITE' OR source_database NOT IN ('US', 'EU')))
),
nodes AS (
    SELECT
        (3 - bit_count(grouping(category, cost_type, account_num)))::INT AS level,
        source_database, section, category, cost_type, account_num,
        coalesce(sum(COLUMNS('^(cy_|py_|m\d)')), 0)
    FROM costs
    GROUP BY source_database, section, ROLLUP (category, cost_type, account_num)
)
SELECT
    level, source_database, section, category, cost_type, account_num,
    IF(level >= 2, row_number() OVER siblings, NULL)::INT AS position,
    COLUMNS('^[cp]y_'),
    cy_month - py_month AS var_month, cy_qtr - py_qtr AS var_qtr, cy_ytd - py_ytd AS var_ytd,
    COLUMNS('^m\d')
FROM nodes
WINDOW siblings AS (
    PARTITION BY level, source_database, section, category, IF(level = 3, cost_type, NULL)
    ORDER BY round(cy_ytd, 2) DESC, cost_type, account_num
)
