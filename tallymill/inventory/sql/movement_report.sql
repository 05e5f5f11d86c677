-- Uses: inventory_movement
WITH cleaned AS (
    SELECT * REPLACE (
        coalesce(nullif(trim(product_class, ' '), ''), '(unclassified)') AS product_class,
        coalesce(trim(product_name, ' '), '') AS product_name
    )
    FROM inventory_movement
),
nodes AS (
    SELECT
        (2 - bit_count(grouping(product_class, prod_pkg_code)))::INT AS level,
        source_database, product_class, prod_pkg_code, product_name,
        sum(COLUMNS('_kg$'))
    FROM cleaned
    GROUP BY source_database, ROLLUP (product_class, (prod_pkg_code, product_name))
)
SELECT
    level, source_database, product_class, prod_pkg_code, product_name,
    row_number() OVER (
        PARTITION BY level, IF(level > 0, source_database, NULL), IF(level > 1, product_class, NULL)
        ORDER BY
            list_position(['US', 'CN', 'HK', 'EU', 'CL'], source_database),
            source_database, product_class, product_name, prod_pkg_code
    )::INT AS position,
    COLUMNS('_kg$')
FROM nodes
