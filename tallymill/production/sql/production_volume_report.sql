-- Uses: weighed_receipts
WITH weights AS (
    SELECT
        source_database,
        process,
        year_period AS period,
        unnest(['KG', 'DRY_KG']) AS measure,
        unnest([coalesce(kg, 0), coalesce(dry_kg, 0)]) AS w
    FROM weighed_receipts
)
SELECT
    source_database,
    (1 - grouping(process))::INT AS level,
    measure,
    process,
    IF(
        level = 1,
        row_number() OVER (PARTITION BY source_database, level ORDER BY process = 'SITE', process),
        NULL
    )::INT AS position,
    sum(IF(period = 202608, w, 0)) AS cy_month,
    sum(IF(period BETWEEN 202607 AND 202609, w, 0)) AS cy_qtr,
    sum(IF(period BETWEEN 202600 AND 202608, w, 0)) AS cy_ytd,
    sum(IF(period = 202508, w, 0)) AS py_month,
    sum(IF(period BETWEEN 202507 AND 202509, w, 0)) AS py_qtr,
    sum(IF(period BETWEEN 202500 AND 202508, w, 0)) AS py_ytd,
    cy_month - py_month AS var_month, cy_qtr - py_qtr AS var_qtr, cy_ytd - py_ytd AS var_ytd,
    sum(IF(period = 202601, w, 0)) AS m01, sum(IF(period = 202602, w, 0)) AS m02,
    sum(IF(period = 202603, w, 0)) AS m03, sum(IF(period = 202604, w, 0)) AS m04,
    sum(IF(period = 202605, w, 0)) AS m05, sum(IF(period = 202606, w, 0)) AS m06,
    sum(IF(period = 202607, w, 0)) AS m07, sum(IF(period = 202608, w, 0)) AS m08,
    sum(IF(period = 202609, w, 0)) AS m09, sum(IF(period = 202610, w, 0)) AS m10,
    sum(IF(period = 202611, w, 0)) AS m11, sum(IF(period = 202612, w, 0)) AS m12
FROM weights
GROUP BY source_database, measure, ROLLUP (process)
HAVING level = 0 OR measure = 'KG'
