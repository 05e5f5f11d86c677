-- Uses: sales_with_local_amounts
SELECT division, reporting_segment, coalesce(COLUMNS('^[cp]y_'), 0)
FROM (
    SELECT
        division,
        reporting_segment,
        sum(revenue) FILTER (year_period = 202512) AS cy_month,
        sum(revenue) FILTER (year_period BETWEEN 202501 AND 202512) AS cy_ytd,
        sum(revenue) FILTER (year_period BETWEEN 202510 AND 202512) AS cy_qtr,
        sum(revenue) FILTER (year_period = 202601) AS cy_next,
        sum(revenue) FILTER (year_period // 100 = 2025) AS cy_year,
        sum(revenue) FILTER (year_period = 202412) AS py_month,
        sum(revenue) FILTER (year_period BETWEEN 202401 AND 202412) AS py_ytd,
        sum(revenue) FILTER (year_period BETWEEN 202410 AND 202412) AS py_qtr,
        sum(revenue) FILTER (year_period = 202501) AS py_next,
        sum(revenue) FILTER (year_period // 100 = 2024) AS py_year
    FROM sales_with_local_amounts
    GROUP BY ALL
)
