-- Uses: lots_with_sales
WITH nodes AS (
    SELECT
        scope,
        (4 - bit_count(grouping(category, prod_pkg_code, facility, lot_code)))::INT AS level,
        category, prod_pkg_code, source_database, facility, lot_code,
        sum(COLUMNS('kg$|_value'))
    FROM (SELECT *, unnest([source_database, 'ALL']) AS scope FROM lots_with_sales)
    WHERE category IS NOT NULL
    GROUP BY scope, ROLLUP (category, prod_pkg_code, (source_database, facility), lot_code)
)
SELECT
    scope, level, category, prod_pkg_code, source_database, facility, lot_code, kg, dry_kg,
    CASE level WHEN 4 THEN lot_value_usd WHEN 3 THEN pool_value_usd ELSE pack_value_usd END
        AS value_usd,
    CASE level WHEN 1 THEN NULL WHEN 4 THEN lot_value ELSE value_usd END / nullif(dry_kg, 0)
        AS cost_dkg
FROM nodes
