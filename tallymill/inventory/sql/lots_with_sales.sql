-- Lots on hand with their values, null as 0, and their share of the package's sales.
-- Uses: inventory_valuation, sales_and_orders
WITH sold AS (
    SELECT source_database, prod_pkg_code, round(sum(kg), 6) AS total
    FROM sales_and_orders
    WHERE invoice_date BETWEEN DATE '2025-08-14' AND DATE '2026-08-13'
    GROUP BY ALL
)
SELECT
    source_database, prod_pkg_code, facility, lot_code, category, kg,
    coalesce(nullif(trim(product_class, ' '), ''), '(no class)') AS product_class,
    coalesce(COLUMNS('dry_kg|_value'), 0),
    coalesce(total, 0) AS package_sold_kg,
    package_sold_kg * kg / sum(kg) OVER (PARTITION BY source_database, prod_pkg_code) AS sold_kg
FROM inventory_valuation LEFT JOIN sold USING (source_database, prod_pkg_code)
WHERE active AND kg > 0
