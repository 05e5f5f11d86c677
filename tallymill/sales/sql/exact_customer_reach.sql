-- The true counts that approx_customer_reach estimates.
-- Uses: sales_and_orders
SELECT
    (3 - bit_count(grouping(sales_year, reporting_segment, year_period)))::INT AS level,
    sales_year, reporting_segment, year_period,
    count(*) AS line_count,
    count(DISTINCT (source_database, cust_code)) AS customers
FROM (SELECT *, year_period // 100 AS sales_year FROM sales_and_orders)
WHERE kind = 'SALES' AND cust_code IS NOT NULL
GROUP BY ROLLUP (sales_year, reporting_segment, year_period)
HAVING count(*) > 0
