WITH one_product AS (
    FROM products
    QUALIFY row_number() OVER (
        PARTITION BY source_database, product_key ORDER BY product_class, product_name, dry_pct
    ) = 1
),
moves AS (
    SELECT
        s.source_database, prod_pkg_code, product_class, product_name,
        upper(module_id) AS module,
        coalesce(nullif(dry_pct, 0), 100) / 100 AS dry,
        coalesce(
            multiplier * quantity::DOUBLE * IF(upper(qty_um) = 'E', coalesce(pack_measure, 1), 1)
                / nullif(coalesce(u.factor, 1), 0),
            0
        ) AS weight
    FROM stock_records s
    LEFT JOIN one_product USING (source_database, product_key)
    LEFT JOIN lookups u
        ON u.list_name = 'unit' AND u.code = upper(IF(upper(qty_um) = 'E', measure_um, qty_um))
    WHERE record_type = 'MOVE' AND s.year_period BETWEEN 202601 AND 202608 AND multiplier != 0
)
SELECT
    source_database, prod_pkg_code, product_class, product_name,
    sum(IF(module = 'M/G', weight, 0)) AS production_kg,
    sum(IF(module = 'M/G', weight * dry, 0)) AS production_dry_kg,
    sum(IF(module = 'P/O', weight, 0)) AS purchase_kg,
    sum(IF(module = 'O/E', weight, 0)) AS sales_kg,
    sum(IF(module = 'I/C', weight, 0)) AS transfer_kg,
    sum(IF(module IN ('M/G', 'P/O', 'O/E', 'I/C'), 0, weight)) AS other_kg,
    sum(weight) AS net_kg
FROM moves
GROUP BY ALL
