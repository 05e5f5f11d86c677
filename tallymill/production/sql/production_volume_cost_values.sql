-- The rows of production_volume_cost, one for each window.
-- Uses: weighed_receipts
WITH spans AS (
    SELECT
        *,
        unnest(
            [
                ('cy_month', 202608, 202608), ('cy_qtr', 202607, 202609), ('cy_ytd', 202600, 202608),
                ('py_month', 202508, 202508), ('py_qtr', 202507, 202509), ('py_ytd', 202500, 202508)
            ] || [(printf('m%02d', n), 202600 + n, 202600 + n) FOR n IN range(1, 13)]
        ) AS span
    FROM weighed_receipts
),
totals AS (
    SELECT
        source_database, process, product_code, product_name, product_segment, packaging_code,
        prod_pkg_code,
        span[1] AS name,
        sum(kg * inside) AS kg,
        sum(dry_kg * inside) AS dry_kg,
        sum(variance_usd * inside) AS variance,
        sum(kg * average_cost * inside) AS average,
        sum(kg * standard_cost * inside) AS standard
    FROM (SELECT *, IF(year_period BETWEEN span[2] AND span[3], 1, NULL) AS inside FROM spans)
    GROUP BY ALL
),
divisors AS (
    SELECT *, IF(abs(kg) > 0.000001, kg, NULL) AS wet, IF(abs(dry_kg) > 0.000001, dry_kg, NULL) AS dry
    FROM totals
)
SELECT
    * EXCLUDE (name, kg, dry_kg, variance, average, standard, wet, dry),
    unnest([
        'KG', 'DRY_KG', 'VARIANCE_USD', 'AVG_COST', 'STD_COST', 'VARIANCE_PER_KG', 'VARIANCE_PER_DRY_KG'
    ]) AS measure,
    name AS span,
    unnest([kg, dry_kg, variance, average / wet, standard / wet, variance / wet, variance / dry]) AS value
FROM divisors
