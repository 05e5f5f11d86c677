-- The central sales fact, with the division and the amounts in home currency.
-- Uses: valued_invoice_lines, valued_order_lines, team_lookup
WITH stacked AS (
    SELECT 'SALES' AS kind, * FROM valued_invoice_lines
    UNION ALL BY NAME
    SELECT 'ORDER' AS kind, *, ship_date AS invoice_date, kg AS shipped_kg
    FROM valued_order_lines
    WHERE is_open
),
kept AS (
    SELECT *, try_strptime(year_period || '-01', '%Y%m-%d')::DATE AS month_start
    FROM stacked s
    ANTI JOIN lookups x
        ON x.list_name = 'excluded_order'
        AND x.source_database = s.source_database AND x.doc_num = s.order_num
    WHERE s.year_period // 100 >= 2021
)
SELECT
    kind, s.source_database, s.doc_num, seq_num, order_num, s.year_period, order_date, invoice_date,
    CASE
        WHEN invoice_date IS NOT NULL AND month_start IS NOT NULL
            THEN least(greatest(invoice_date, month_start), last_day(month_start))
    END AS period_date,
    cust_code, cust_name, s.cust_group, sales_rep, product_code, product_name, prod_pkg_code,
    coalesce(o.label, segment) AS reporting_segment,
    product_segment, unified_code, s.category, c.label AS category_type, team, focus,
    currency, shipped_kg, kg, revenue, cogs_usd, profit, division, local_revenue, local_cogs
FROM kept s
LEFT JOIN lookups o ON o.list_name = 'segment_override' AND o.code = lower(product_code)
LEFT JOIN lookups c ON c.list_name = 'category_type' AND c.code = lower(s.category)
LEFT JOIN team_lookup t
    ON t.cust_group = lower(trim(regexp_replace(s.cust_group, '["\t]', '', 'g'), ' '))
