-- Revenue, weight and profit per customer and product, one row for each date and window.
-- Uses: sales_and_orders
WITH dated AS (
    SELECT *, unnest(['od', 'id']) AS basis, unnest([order_date, invoice_date]) AS day
    FROM sales_and_orders
),
flagged AS (
    SELECT
        *,
        year(day) = 2023 AS in_year_minus_3,
        year(day) = 2024 AS in_year_minus_2,
        year(day) = 2025 AS in_year_minus_1,
        year(day) = 2026 AS in_year_current,
        day BETWEEN '2025-08-14' AND '2026-08-13' AS in_l12m,
        day BETWEEN '2024-08-14' AND '2025-08-13' AS in_l12mya,
        DATE '2026-08-14' - day BETWEEN 1 AND 365 AS in_l365d,
        DATE '2026-08-14' - day BETWEEN 366 AND 730 AS in_l365dya,
        day BETWEEN '2026-05-01' AND '2026-07-31' AS in_l3m,
        day BETWEEN '2026-08-01' AND '2026-08-13' AS in_mtd,
        order_date > '2026-08-14' AND invoice_date <= '2026-08-14' AS in_backlog,
        in_l12m::INT - in_year_minus_1::INT AS in_l12mxpy,
        in_l365d::INT - in_year_minus_1::INT AS in_l365dxpy
    FROM dated
),
weighted AS (
    SELECT
        coalesce(COLUMNS('team|sales_rep|cust_group|cust_name|unified|product_seg'), 'Unassigned'),
        (SELECT max(unified_name) FROM unified_products u WHERE u.unified_code = flagged.unified_code) AS unified_name,
        category, category_type, basis, revenue, shipped_kg, profit,
        coalesce(COLUMNS('^in_')::INT, 0)
    FROM flagged
)
SELECT
    team, sales_rep, cust_group, cust_name, unified_code, product_segment,
    coalesce(max(COLUMNS('^unified_name|^category')), 'Unassigned'),
    basis || span[3:] AS cell,
    coalesce(sum(revenue * weight), 0) AS rev,
    coalesce(sum(shipped_kg * weight), 0) AS kg,
    coalesce(sum(profit * weight), 0) AS profit
FROM (UNPIVOT weighted ON COLUMNS('^in_') INTO NAME span VALUE weight)
GROUP BY ALL
