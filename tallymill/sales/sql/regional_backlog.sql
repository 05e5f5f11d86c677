-- Uses: backlog
WITH nodes AS (
    SELECT
        (4 - bit_count(grouping(sales_rep, cust_group, cust_code, product_code)))::INT AS level,
        sales_rep, cust_group, source_database, cust_code, product_code,
        sum(COLUMNS('^(cy|bgt|py)_'))
    FROM backlog
    WHERE source_database IN ('CN', 'HK')
    GROUP BY ROLLUP (sales_rep, cust_group, (source_database, cust_code), product_code)
    HAVING count(*) > 0
)
SELECT
    level, sales_rep, cust_group, source_database, cust_code, product_code,
    row_number() OVER (
        PARTITION BY
            level,
            IF(level > 1, sales_rep, NULL),
            IF(level > 2, cust_group, NULL),
            IF(level > 3, [source_database, cust_code], NULL)
        ORDER BY
            CASE level WHEN 1 THEN sales_rep WHEN 2 THEN cust_group END = 'NEW BUSINESS',
            IF(level > 1, round(cy_year, 2), NULL) DESC,
            sales_rep, cust_group, source_database, cust_code, product_code
    )::INT AS position,
    COLUMNS('^(cy|bgt|py)_')
FROM nodes
