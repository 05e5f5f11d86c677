-- Order lines that are neither cancelled nor closed, with their values.
-- Uses: matched_trade_lines, latest_rates
SELECT
    l.*,
    upper(order_status) IN ('OPEN', 'PARTIALLY SHIPPED') AS is_open,
    coalesce(
        (
            SELECT min(c.year_period) FROM lookups c
            WHERE c.list_name = 'calendar' AND l.ship_date BETWEEN c.begin_date AND c.end_date
                AND l.source_database NOT IN ('CN', 'HK')
        ),
        strftime(l.ship_date, '%Y%m')::INT
    ) AS year_period,
    IF(l.source_database IN ('US', 'EU'), standard_cost * package_factor, average_cost * price_factor)
        AS cost_per_kg,
    IF(home_currency = 'USD', 1, home.rate) AS home_rate,
    price_per_kg * kg / nullif(IF(upper(currency) = 'USD', 1, ordered.rate), 0) AS revenue,
    revenue * home_rate AS local_revenue,
    cost_per_kg * kg AS local_cogs,
    local_cogs / nullif(home_rate, 0) AS cogs_usd,
    revenue - cogs_usd AS profit
FROM matched_trade_lines l
JOIN stock_records pool USING (source_database, prod_pkg_code, facility)
LEFT JOIN latest_rates ordered ON ordered.list_name = 'avg_rate' AND ordered.code = upper(currency)
LEFT JOIN latest_rates home ON home.list_name = 'avg_rate' AND home.code = home_currency
WHERE doc_type = 'ORDER' AND record_type = 'POOL'
    AND NOT cancelled AND NOT closed AND year(order_date) > 2007
