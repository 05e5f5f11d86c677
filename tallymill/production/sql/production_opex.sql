-- Uses: whole_ledger
WITH lines AS (
    SELECT
        l.source_database, a.category, a.label AS process, a.detail AS cost_type, account_num,
        posting_period AS period, amount_usd AS usd
    FROM whole_ledger l
    JOIN lookups a
        ON a.list_name = 'process_account' AND replace(a.code, '-', '') = replace(account_num, '-', '')
    WHERE l.year_period >= 202501 AND posting_period // 100 IN (2025, 2026)
)
SELECT
    source_database, category, process, cost_type, account_num,
    sum(usd) FILTER (period = 202608) AS cy_month,
    sum(usd) FILTER (period BETWEEN 202607 AND 202609) AS cy_qtr,
    sum(usd) FILTER (period BETWEEN 202601 AND 202608) AS cy_ytd,
    sum(usd) FILTER (period = 202508) AS py_month,
    sum(usd) FILTER (period BETWEEN 202507 AND 202509) AS py_qtr,
    sum(usd) FILTER (period BETWEEN 202501 AND 202508) AS py_ytd,
    cy_month - py_month AS var_month, cy_qtr - py_qtr AS var_qtr, cy_ytd - py_ytd AS var_ytd,
    sum(usd) FILTER (period = 202601) AS m01, sum(usd) FILTER (period = 202602) AS m02,
    sum(usd) FILTER (period = 202603) AS m03, sum(usd) FILTER (period = 202604) AS m04,
    sum(usd) FILTER (period = 202605) AS m05, sum(usd) FILTER (period = 202606) AS m06,
    sum(usd) FILTER (period = 202607) AS m07, sum(usd) FILTER (period = 202608) AS m08,
    sum(usd) FILTER (period = 202609) AS m09, sum(usd) FILTER (period = 202610) AS m10,
    sum(usd) FILTER (period = 202611) AS m11, sum(usd) FILTER (period = 202612) AS m12,
    CASE
        WHEN category IS NOT NULL AND process IS NOT NULL
            THEN sum(cy_ytd) OVER (PARTITION BY source_database, category, process)
    END AS process_ytd
FROM lines
GROUP BY source_database, category, process, cost_type, account_num
