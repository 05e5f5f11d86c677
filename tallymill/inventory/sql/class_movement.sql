-- Uses: movement_report
WITH nodes AS (
    SELECT
        (2 - bit_count(grouping(source_database, prod_pkg_code)))::INT AS depth,
        source_database, prod_pkg_code, product_name,
        sum(COLUMNS('_kg$'))
    FROM movement_report
    WHERE level = 2 AND upper(product_class) = 'REWORK'
    GROUP BY ROLLUP (source_database, (prod_pkg_code, product_name))
    HAVING count(*) > 0
)
SELECT
    depth AS level, source_database, prod_pkg_code, product_name,
    row_number() OVER (
        PARTITION BY depth, IF(depth = 2, source_database, NULL)
        ORDER BY
            list_position(['US', 'CN', 'HK', 'EU', 'CL'], source_database),
            source_database, product_name, prod_pkg_code
    )::INT AS position,
    COLUMNS('_kg$')
FROM nodes
