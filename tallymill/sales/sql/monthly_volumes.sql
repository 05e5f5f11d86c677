-- Kilograms sold and on order, per node of the volume reports and month.
-- Uses: sales_and_orders
WITH lines AS (
    SELECT
        kind,
        source_database,
        coalesce(trim(COLUMNS('product_name|prod_pkg_code|cust_name'), ' '), ''),
        strftime(period_date, '%Y%m')::INT AS year_month,
        coalesce(kg, 0) AS kg
    FROM sales_and_orders
    WHERE (kind = 'SALES' AND period_date BETWEEN DATE '2025-09-01' AND DATE '2026-08-31')
        OR (kind = 'ORDER' AND period_date >= DATE '2025-07-01')
)
SELECT
    kind,
    (3 - bit_count(grouping(product_name, source_database, cust_name)))::INT AS level,
    product_name, prod_pkg_code, source_database, cust_name, year_month,
    sum(kg) AS kg
FROM lines
WHERE product_name != ''
GROUP BY kind, year_month, ROLLUP ((product_name, prod_pkg_code), source_database, cust_name)
