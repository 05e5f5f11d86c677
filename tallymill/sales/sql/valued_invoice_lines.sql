-- Invoice lines with their values and all their descriptive columns.
-- Uses: matched_trade_lines
WITH rated AS (
    SELECT
        l.* RENAME (kg AS shipped_kg, doc_date AS invoice_date, posting_period AS year_period),
        coalesce(cogs / nullif(l.kg, 0), 0) AS cost_per_kg,
        CASE
            WHEN l.source_database IN ('US', 'HK') THEN currency_rate
            WHEN upper(currency) = home_currency THEN r.factor
            ELSE 1
        END::DOUBLE AS usd_rate,
        IF(l.source_database = 'US', usd_rate, 1 / nullif(usd_rate, 0)) AS dollars_per_unit
    FROM matched_trade_lines l
    LEFT JOIN lookups r
        ON r.list_name = 'avg_rate' AND r.code = home_currency AND r.year_period = posting_period
    WHERE doc_type = 'INVOICE' AND NOT header_cancelled AND posting_period >= 200801
)
SELECT
    *,
    IF(upper(cm_dm_type) = 'PRICE', 0, shipped_kg) AS kg,
    shipped_kg * dry_pct / 100 AS dry_kg,
    price_per_kg * dollars_per_unit * shipped_kg AS revenue,
    cost_per_kg * dollars_per_unit * shipped_kg AS cogs_usd,
    revenue - cogs_usd AS profit,
    price_per_kg * currency_rate * shipped_kg AS local_revenue,
    cost_per_kg * cogs_rate * shipped_kg AS local_cogs,
    (price_per_kg * currency_rate - cost_per_kg * cogs_rate) * IF(upper(ref_type) = 'CM', -1, 1)
        AS local_profit_per_kg
FROM rated
