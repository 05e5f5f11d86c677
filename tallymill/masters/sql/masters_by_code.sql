-- Uses: customer_master, product_master
WITH stacked (kind, source_database, code, name, grouping_1, grouping_2) AS (
    SELECT 'CUSTOMER', upper(source_database), cust_code, cust_name, cust_group, sales_rep
    FROM customer_master
    UNION ALL
    SELECT
        'PRODUCT', upper(source_database), product_code, product_name, product_segment,
        upper(product_division)
    FROM product_master
),
cleaned AS (
    SELECT * REPLACE (
        coalesce(name, IF(kind = 'CUSTOMER', 'UNKNOWN', '(No Product Master)')) AS name,
        coalesce(grouping_1, 'NEW BUSINESS') AS grouping_1,
        coalesce(grouping_2, 'NEW BUSINESS') AS grouping_2
    )
    FROM (SELECT nullif(trim(COLUMNS(*), ' '), '') FROM stacked)
    WHERE code IS NOT NULL
)
SELECT * FROM cleaned
QUALIFY row_number() OVER (
    PARTITION BY kind, source_database, code ORDER BY name, grouping_1, grouping_2
) = 1
