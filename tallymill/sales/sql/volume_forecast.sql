-- Fits each package's 24 points one by one, with the empty months filled in.
-- Uses: sales_and_orders
WITH months AS (
    SELECT
        source_database,
        prod_pkg_code,
        date_diff('month', DATE '2024-07-01', period_date) AS x,
        coalesce(sum(kg), 0) AS y
    FROM sales_and_orders
    WHERE kind = 'SALES' AND prod_pkg_code IS NOT NULL
        AND period_date BETWEEN DATE '2024-08-01' AND DATE '2026-07-31'
    GROUP BY ALL
),
points AS (
    SELECT *, unnest(range(1, 25)) AS x
    FROM (SELECT DISTINCT source_database, prod_pkg_code FROM months)
),
fits AS (
    SELECT
        source_database,
        prod_pkg_code,
        count(y)::INT AS active_months,
        avg(coalesce(y, 0)) AS mean_kg,
        regr_slope(coalesce(y, 0), x) AS slope,
        regr_intercept(coalesce(y, 0), x) AS intercept
    FROM points LEFT JOIN months USING (source_database, prod_pkg_code, x)
    GROUP BY ALL
)
SELECT
    * EXCLUDE (intercept),
    list_sum([greatest(intercept + slope * x, 0) FOR x IN [25, 26, 27]]) AS forecast_kg
FROM fits
