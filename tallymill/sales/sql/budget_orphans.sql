-- Uses: monthly_budget, masters_by_code
SELECT
    b.source_database,
    nullif(trim(cust_code, ' '), '') AS cust_code,
    nullif(trim(product_code, ' '), '') AS product_code,
    c.code IS NULL AS no_customer,
    p.code IS NULL AS no_product,
    sum(coalesce(budget_rev, 0))::DECIMAL(28, 2) AS orphan_revenue,
    count(*) AS row_count
FROM monthly_budget b
LEFT JOIN masters_by_code c
    ON c.kind = 'CUSTOMER' AND c.source_database = b.source_database AND c.code = trim(cust_code, ' ')
LEFT JOIN masters_by_code p
    ON p.kind = 'PRODUCT' AND p.source_database = b.source_database
    AND p.code = trim(product_code, ' ')
WHERE budget_year = 2026 AND (c.code IS NULL OR p.code IS NULL)
GROUP BY ALL
