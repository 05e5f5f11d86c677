-- Overlaps every receipt's stretch of the running sum with every issue's. Each side ends with an endless null period.
WITH weights AS (
    SELECT
        s.source_database, prod_pkg_code, s.year_period,
        multiplier * (quantity * 10000)::HUGEINT
            * (IF(upper(qty_um) = 'E', coalesce(pack_measure, 1), 1) * 10000)::HUGEINT * 1000 AS above,
        nullif((coalesce(u.factor, 1)::DECIMAL(38, 8) * 100000000)::HUGEINT, 0) AS below,
        sign(above) * sign(below) * ((2 * abs(above) + abs(below)) // (2 * abs(below))) AS grams
    FROM stock_records s
    LEFT JOIN lookups u ON u.list_name = 'unit' AND u.code = upper(IF(upper(qty_um) = 'E', measure_um, qty_um))
    WHERE record_type = 'MOVE' AND prod_pkg_code IS NOT NULL AND s.year_period IS NOT NULL
),
flows AS (
    SELECT source_database, prod_pkg_code, year_period, grams > 0 AS is_in, sum(abs(grams)) AS size
    FROM weights WHERE grams != 0 GROUP BY ALL
    UNION ALL
    SELECT DISTINCT source_database, prod_pkg_code, NULL, unnest([true, false]), 1e30::HUGEINT FROM weights
),
stretches AS (
    SELECT *, sum(size) OVER (PARTITION BY source_database, prod_pkg_code, is_in ORDER BY year_period) AS stop
    FROM flows
),
matches AS (
    SELECT
        source_database, prod_pkg_code, r.year_period AS receipt_period, i.year_period AS issue_period,
        least(r.stop, i.stop) - greatest(r.stop - r.size, i.stop - i.size) AS grams
    FROM stretches r JOIN stretches i USING (source_database, prod_pkg_code)
    WHERE r.is_in AND NOT i.is_in AND grams > 0 AND coalesce(receipt_period, issue_period) IS NOT NULL
)
SELECT
    * EXCLUDE (grams),
    CASE
        WHEN receipt_period <= issue_period THEN 'MATCHED'
        WHEN receipt_period > issue_period THEN 'BACKORDER'
        WHEN issue_period IS NULL THEN 'ON_HAND'
        ELSE 'SHORT'
    END AS status,
    (grams::DECIMAL(35, 0) * 0.001)::DECIMAL(38, 3) AS kg
FROM matches
