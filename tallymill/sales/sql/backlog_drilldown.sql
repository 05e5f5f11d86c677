-- Uses: backlog
WITH nodes AS (
    SELECT
        (4 - bit_count(grouping(cust_group, segment, cust_code, product_code)))::INT AS level,
        cust_group, segment, source_database, cust_code, product_code,
        first(sales_rep ORDER BY round(customer_total, 2) DESC, sales_rep) AS top_rep,
        sum(COLUMNS('^(cy|bgt|py)_'))
    FROM backlog
    GROUP BY ROLLUP (cust_group, segment, (source_database, cust_code), product_code)
    HAVING count(*) > 0
)
SELECT
    level, cust_group, segment, source_database, cust_code, product_code,
    IF(level IN (1, 3), top_rep, NULL) AS sales_rep,
    row_number() OVER (
        PARTITION BY
            level,
            IF(level > 1, cust_group, NULL),
            IF(level > 2, segment, NULL),
            IF(level > 3, [source_database, cust_code], NULL)
        ORDER BY
            cust_group = 'NEW BUSINESS', round(cy_year, 2) DESC,
            cust_group, segment, source_database, cust_code, product_code
    )::INT AS position,
    COLUMNS('^(cy|bgt|py)_')
FROM nodes
