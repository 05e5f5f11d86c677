-- Uses: inventory_valuation
SELECT
    source_database,
    sum(coalesce(lot_value, 0)) AS value_local,
    sum(coalesce(lot_value_usd, 0)) AS value_usd,
    value_local / nullif(value_usd, 0) AS implied_rate,
    count(*) AS lot_count
FROM inventory_valuation
WHERE active AND kg > 0
GROUP BY source_database
