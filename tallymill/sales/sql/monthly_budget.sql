WITH months AS (
    SELECT
        *,
        upper(trim(source_label, ' ')) AS label,
        unnest(range(1, 13))::INT AS month_num,
        unnest(list_value(*COLUMNS('^qty_'))) AS budget_qty,
        unnest(list_value(*COLUMNS('^rev_'))) AS budget_rev
    FROM budget_lines
)
SELECT
    CASE label WHEN 'USA' THEN 'US' WHEN 'HONG KONG' THEN 'HK' ELSE label END AS source_database,
    budget_year,
    month_num,
    make_date(budget_year, month_num, 1) AS month_date,
    cust_code,
    product_code,
    source_database || '-' || nullif(upper(trim(cust_code, ' ')), '') AS cust_uid,
    source_database || '-' || nullif(upper(trim(product_code, ' ')), '') AS product_uid,
    budget_qty,
    budget_rev,
    price AS budget_price
FROM months
