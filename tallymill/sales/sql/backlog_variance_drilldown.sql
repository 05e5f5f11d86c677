-- Uses: backlog
WITH nodes AS (
    SELECT
        (4 - bit_count(grouping(cust_group, cust_code, product_code)))::INT AS level,
        segment, cust_group, source_database, cust_code, product_code,
        sum(COLUMNS('^(cy|bgt|py)_'))
    FROM backlog
    GROUP BY segment, ROLLUP (cust_group, (source_database, cust_code), product_code)
)
SELECT
    level, segment, cust_group, source_database, cust_code, product_code,
    row_number() OVER (
        PARTITION BY
            level,
            IF(level > 1, segment, NULL),
            IF(level > 2, cust_group, NULL),
            IF(level > 3, [source_database, cust_code], NULL)
        ORDER BY
            CASE level WHEN 1 THEN segment WHEN 2 THEN cust_group END = 'NEW BUSINESS',
            IF(level <= 2, round(cy_year - bgt_year, 2), -round(cy_year, 2)),
            segment, cust_group, source_database, cust_code, product_code
    )::INT AS position,
    COLUMNS('^(cy|bgt|py)_'),
    cy_year - bgt_year AS variance
FROM nodes
