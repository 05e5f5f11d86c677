-- Compares every orphan with every master. One edit apart means that common start and end leave one character at most.
-- Uses: budget_orphans, masters_by_code
WITH orphans AS (
    SELECT kind, source_database, code, sum(orphan_revenue)::DECIMAL(38, 2) AS orphan_revenue
    FROM (
        SELECT 'CUSTOMER' AS kind, cust_code AS code, * FROM budget_orphans WHERE no_customer
        UNION ALL
        SELECT 'PRODUCT', product_code, * FROM budget_orphans WHERE no_product
    )
    WHERE code IS NOT NULL
    GROUP BY ALL
),
pairs AS (
    SELECT kind, source_database, o.code, m.code AS master_code, name, upper(o.code) AS a, upper(m.code) AS b
    FROM orphans o JOIN masters_by_code m USING (kind, source_database)
),
near AS (
    FROM pairs
    WHERE abs(length(a) - length(b)) <= 1 AND list_bool_or([
        left(a, n) = left(b, n)
            AND substr(a, n + 1 + (length(a) >= length(b))::INT) = substr(b, n + 1 + (length(b) >= length(a))::INT)
        FOR n IN range(greatest(length(a), length(b)))
    ])
)
SELECT
    kind, source_database, code AS orphan_code, master_code, name AS master_name,
    (a != b)::INT AS distance,
    IF(a IS NULL, NULL, row_number() OVER (PARTITION BY kind, source_database, code ORDER BY a != b, master_code))::INT
        AS position,
    orphan_revenue
FROM orphans LEFT JOIN near USING (kind, source_database, code)
