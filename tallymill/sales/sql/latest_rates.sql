-- Each currency's rate at its own greatest period, per rate list.
SELECT list_name, code, factor::DOUBLE AS rate
FROM lookups
WHERE list_name IN ('avg_rate', 'spot_rate')
QUALIFY year_period = max(year_period) OVER (PARTITION BY list_name, code)
