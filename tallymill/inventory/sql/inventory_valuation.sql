WITH units AS (SELECT code, factor::DOUBLE AS factor FROM lookups WHERE list_name = 'unit'),
lots AS (
    SELECT
        l.source_database, l.prod_pkg_code, l.facility, l.lot_code, product_name, product_class,
        c.label AS category,
        (
            SELECT min(party_name) FROM parties v
            WHERE party_type = 'SUPPLIER'
                AND v.source_database = l.source_database AND party_code = l.supplier_code
        ) AS supplier_name,
        l.active,
        (DATE '2026-08-14' - l.created_date)::INT AS days_old,
        CASE
            WHEN days_old <= 30 THEN '0-30'
            WHEN days_old <= 90 THEN '31-90'
            WHEN days_old <= 180 THEN '91-180'
            ELSE 'OVER_180'
        END AS age_band,
        coalesce(q.factor, 1) AS per_kg,
        IF(
            upper(l.qty_um) = 'E',
            l.quantity::DOUBLE * l.pack_measure / nullif(coalesce(m.factor, 1), 0),
            l.quantity / nullif(per_kg, 0)
        ) AS kg,
        IF(dry_pct = 0, 1, dry_pct / 100) AS dry,
        nullif(IF(s.category = 'USD', 1, r.factor), 0) AS rate,
        {'lot': l.average_cost, 'pool': pool.average_cost, 'pack': pack.average_cost} AS costs
    FROM stock_records l
    JOIN products p USING (source_database, product_key)
    JOIN stock_records pack
        ON pack.record_type = 'PACK'
        AND pack.source_database = l.source_database AND pack.prod_pkg_code = l.prod_pkg_code
    JOIN stock_records pool
        ON pool.record_type = 'POOL' AND pool.active AND pool.source_database = l.source_database
        AND pool.prod_pkg_code = l.prod_pkg_code AND pool.facility = l.facility
    LEFT JOIN units q ON q.code = upper(l.qty_um)
    LEFT JOIN units m ON m.code = upper(l.measure_um)
    LEFT JOIN lookups c ON c.list_name = 'stock_category' AND c.code = upper(product_class)
    LEFT JOIN lookups s ON s.list_name = 'source' AND s.source_database = l.source_database
    LEFT JOIN lookups r ON r.list_name = 'avg_rate' AND r.code = s.category AND r.year_period = 202608
    WHERE l.record_type = 'LOT' AND l.facility != 'TBD_WHS'
)
SELECT
    * EXCLUDE (per_kg, dry, rate, costs),
    kg * dry AS dry_kg,
    costs.lot * per_kg AS lot_cost_kg, lot_cost_kg / dry AS lot_cost_dkg,
    kg * lot_cost_kg AS lot_value, lot_value / rate AS lot_value_usd,
    costs.pool * per_kg AS pool_cost_kg, pool_cost_kg / dry AS pool_cost_dkg,
    kg * pool_cost_kg AS pool_value, pool_value / rate AS pool_value_usd,
    costs.pack * per_kg AS pack_cost_kg, pack_cost_kg / dry AS pack_cost_dkg,
    kg * pack_cost_kg AS pack_value, pack_value / rate AS pack_value_usd
FROM lots
