-- Uses: lots_with_sales
WITH nodes AS (
    SELECT
        scope,
        (2 - bit_count(grouping(product_class, prod_pkg_code)))::INT AS level,
        product_class, prod_pkg_code,
        sum(COLUMNS('kg$|_value'))
    FROM (SELECT *, unnest([source_database, 'ALL']) AS scope FROM lots_with_sales)
    GROUP BY scope, ROLLUP (product_class, prod_pkg_code)
)
SELECT
    scope, level, product_class, prod_pkg_code, kg, dry_kg, sold_kg,
    pack_value_usd AS value_usd,
    IF(level != 1, value_usd / nullif(dry_kg, 0), NULL) AS cost_dkg,
    IF(level != 1 AND sold_kg > 0.000001, 12 * kg / sold_kg, NULL) AS months_on_hand
FROM nodes
