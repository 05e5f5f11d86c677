-- Uses: lots_with_sales
WITH nodes AS (
    SELECT
        (4 - bit_count(grouping(product_class, prod_pkg_code, facility, lot_code)))::INT AS level,
        source_database, product_class, prod_pkg_code, facility, lot_code,
        sum(COLUMNS('kg$|_value'))
    FROM lots_with_sales
    GROUP BY source_database, ROLLUP (product_class, prod_pkg_code, facility, lot_code)
)
SELECT
    level, source_database, product_class, prod_pkg_code, facility, lot_code, kg, dry_kg, sold_kg,
    CASE level WHEN 4 THEN lot_value WHEN 3 THEN pool_value ELSE pack_value END AS value_local,
    CASE level WHEN 4 THEN lot_value_usd WHEN 3 THEN pool_value_usd ELSE pack_value_usd END
        AS value_usd,
    CASE WHEN level = 2 THEN value_usd WHEN level > 2 THEN value_local END / kg AS cost_kg,
    cost_kg * kg / nullif(dry_kg, 0) AS cost_dkg,
    IF(level IN (0, 2, 3) AND sold_kg > 0.000001, 12 * kg / sold_kg, NULL) AS months_on_hand
FROM nodes
