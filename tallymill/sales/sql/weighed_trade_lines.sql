-- Trade lines with all their columns, their unit factors, weight and price per kilogram.
WITH units AS (SELECT code, factor::DOUBLE AS factor FROM lookups WHERE list_name = 'unit')
SELECT
    l.*,
    package_unit.factor AS package_factor,
    price_unit.factor AS price_factor,
    CASE
        WHEN upper(qty_um) = 'E' OR coalesce(trim(qty_um, ' '), '') = ''
            THEN quantity::DOUBLE * packaging.factor / nullif(package_factor, 0)
        WHEN doc_type = 'INVOICE' THEN quantity / nullif(quantity_unit.factor, 0)
        ELSE quantity / nullif(price_factor, 0)
    END AS kg,
    CASE
        WHEN upper(price_um) = 'E' THEN gross_price / nullif(packaging.factor, 0) * package_factor
        ELSE gross_price * price_factor
    END AS price_per_kg
FROM trade_lines l
JOIN lookups packaging
    ON packaging.list_name = 'packaging'
    AND packaging.source_database = l.source_database AND packaging.code = l.packaging_code
LEFT JOIN units package_unit ON package_unit.code = upper(packaging.label)
LEFT JOIN units quantity_unit ON quantity_unit.code = upper(qty_um)
LEFT JOIN units price_unit ON price_unit.code = upper(price_um)
