-- Uses: lots_with_sales
WITH nodes AS (
    SELECT
        (3 - bit_count(grouping(facility, prod_pkg_code, lot_code)))::INT AS level,
        source_database, facility, prod_pkg_code, lot_code,
        sum(COLUMNS('kg$|_value'))
    FROM lots_with_sales
    GROUP BY source_database, ROLLUP (facility, prod_pkg_code, lot_code)
)
SELECT
    level, source_database, facility, prod_pkg_code, lot_code, kg, dry_kg, sold_kg,
    IF(level = 3, lot_value, pool_value) AS value_local,
    IF(level = 3, lot_value_usd, pool_value_usd) AS value_usd,
    CASE level WHEN 2 THEN value_usd WHEN 3 THEN value_local END / kg AS cost_kg,
    cost_kg * kg / nullif(dry_kg, 0) AS cost_dkg,
    IF(level IN (0, 2) AND sold_kg > 0.000001, 12 * kg / sold_kg, NULL) AS months_on_hand
FROM nodes
