-- Uses: sales_and_orders, monthly_budget, masters_by_code
WITH amounts AS (
    SELECT
        source_database, cust_code, product_code,
        (year_period // 100)::TEXT AS series, year_period % 100 AS period, revenue AS amount
    FROM sales_and_orders
    WHERE invoice_date IS NOT NULL AND year_period // 100 BETWEEN 2022 AND 2026
    UNION ALL
    SELECT source_database, cust_code, product_code, 'budget', month_num, budget_rev
    FROM monthly_budget
    WHERE budget_year = 2026
),
sums AS (
    SELECT
        source_database,
        nullif(trim(cust_code, ' '), '') AS cust_code,
        nullif(trim(product_code, ' '), '') AS product_code,
        bool_and(series = 'budget') AS no_sales,
        sum(amount) FILTER (series = '2026' AND period = 8) AS cy_month,
        sum(amount) FILTER (series = '2026' AND period <= 8) AS cy_ytd,
        sum(amount) FILTER (series = '2026' AND period IN (7, 8, 9)) AS cy_qtr,
        sum(amount) FILTER (series = '2026' AND period = 9) AS cy_next,
        sum(amount) FILTER (series = '2026') AS cy_year,
        sum(amount) FILTER (series = 'budget' AND period = 8) AS bgt_month,
        sum(amount) FILTER (series = 'budget' AND period <= 8) AS bgt_ytd,
        sum(amount) FILTER (series = 'budget' AND period IN (7, 8, 9)) AS bgt_qtr,
        sum(amount) FILTER (series = 'budget' AND period = 9) AS bgt_next,
        sum(amount) FILTER (series = 'budget') AS bgt_year,
        sum(amount) FILTER (series = '2025' AND period = 8) AS py_month,
        sum(amount) FILTER (series = '2025' AND period <= 8) AS py_ytd,
        sum(amount) FILTER (series = '2025' AND period IN (7, 8, 9)) AS py_qtr,
        sum(amount) FILTER (series = '2025' AND period = 9) AS py_next,
        sum(amount) FILTER (series = '2025') AS py_year,
        sum(amount) FILTER (series = '2022') AS trend_4,
        sum(amount) FILTER (series = '2023') AS trend_3,
        sum(amount) FILTER (series = '2024') AS trend_2,
        sum(amount) FILTER (series = '2025') AS trend_1,
        sum(amount) FILTER (series = '2026') AS trend_0
    FROM amounts
    GROUP BY ALL
),
described AS (
    SELECT
        s.source_database,
        cust_code,
        product_code,
        coalesce(c.name, 'UNKNOWN') AS cust_name,
        coalesce(c.grouping_1, 'NEW BUSINESS') AS cust_group,
        coalesce(c.grouping_2, 'NEW BUSINESS') AS sales_rep,
        coalesce(p.name, '(No Product Master)') AS product_name,
        coalesce(p.grouping_1, 'NEW BUSINESS') AS segment,
        coalesce(p.grouping_2, 'NEW BUSINESS') AS product_division,
        no_sales,
        no_sales AND c.code IS NULL AS no_customer,
        no_sales AND p.code IS NULL AS no_product,
        coalesce(COLUMNS('^(cy|bgt|py)_'), 0),
        IF(abs(COLUMNS('^trend_')) < 0.005, NULL, COLUMNS('^trend_'))
    FROM sums s
    LEFT JOIN masters_by_code c
        ON c.kind = 'CUSTOMER' AND c.source_database = s.source_database AND c.code = cust_code
    LEFT JOIN masters_by_code p
        ON p.kind = 'PRODUCT' AND p.source_database = s.source_database AND p.code = product_code
)
SELECT
    *,
    sum(cy_year) OVER (PARTITION BY segment, cust_group) AS group_total,
    sum(cy_year) OVER (PARTITION BY segment, source_database, cust_code) AS customer_total
FROM described
