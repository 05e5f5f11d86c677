-- Cube facts with all their columns and their dollar amount.
SELECT
    f.*,
    IF(currency = 'USD', amount, amount * r.factor) AS amount_usd,
    CASE WHEN currency = 'USD' THEN false WHEN currency IS NOT NULL THEN r.factor IS NULL END
        AS rate_missing
FROM cube_facts f
LEFT JOIN lookups r
    ON r.list_name = 'forecast_rate' AND r.code = currency
    AND (r.year_period // 100) || 'M' || (r.year_period % 100) = time_period
