-- The backlog summary in two editions: for all sources, and for the region alone.
-- Uses: backlog
WITH editions AS (
    SELECT 'all' AS edition, * FROM backlog
    UNION ALL
    SELECT 'region', * FROM backlog WHERE source_database IN ('CN', 'HK')
),
nodes AS (
    SELECT
        edition,
        dimension,
        (1 - grouping(member))::INT AS level,
        member,
        sum(COLUMNS('^(cy|bgt|py|trend)_')) / 1000
    FROM (UNPIVOT editions ON segment, sales_rep, product_division INTO NAME dimension VALUE member)
    GROUP BY edition, dimension, ROLLUP (member)
)
SELECT
    edition, dimension, level, member,
    IF(level = 1, row_number() OVER siblings, NULL)::INT AS position,
    COLUMNS('^(cy|bgt|py)_'),
    cy_month - bgt_month AS var_bgt_month, cy_ytd - bgt_ytd AS var_bgt_ytd,
    cy_qtr - bgt_qtr AS var_bgt_qtr, cy_next - bgt_next AS var_bgt_next,
    cy_year - bgt_year AS var_bgt_year,
    cy_month - py_month AS var_py_month, cy_ytd - py_ytd AS var_py_ytd,
    cy_qtr - py_qtr AS var_py_qtr, cy_next - py_next AS var_py_next,
    cy_year - py_year AS var_py_year,
    COLUMNS('^trend_'),
    (bgt_year - cy_year) / nullif(bgt_year, 0) AS budget_left,
    140 / 365 AS year_left
FROM nodes
WINDOW siblings AS (
    PARTITION BY edition, dimension, level
    ORDER BY member = 'NEW BUSINESS', NOT (dimension = 'segment' AND member = 'COATINGS'), member
)
