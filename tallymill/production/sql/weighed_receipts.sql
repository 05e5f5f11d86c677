-- Batch receipts of a known process, with their weights and their journal's variance.
-- Uses: absorption_by_journal, segmented_products
SELECT
    r.source_database, process, product_code, product_name, product_segment, packaging_code,
    prod_pkg_code, r.year_period, variance_usd,
    average_cost::DOUBLE AS average_cost,
    standard_cost::DOUBLE AS standard_cost,
    quantity::DOUBLE * IF(upper(qty_um) = 'E', k.factor, 1) / nullif(coalesce(u.factor, 1), 0) AS kg,
    kg * IF(dry_pct = 0, 100, dry_pct) / 100 AS dry_kg
FROM stock_records r
JOIN absorption_by_journal USING (source_database, journal_number)
LEFT JOIN segmented_products USING (source_database, product_key)
LEFT JOIN lookups k
    ON k.list_name = 'packaging' AND k.source_database = r.source_database AND k.code = packaging_code
LEFT JOIN lookups u
    ON u.list_name = 'unit' AND u.code = upper(IF(upper(qty_um) = 'E', k.label, qty_um))
WHERE record_type = 'RECEIPT' AND process IS NOT NULL
