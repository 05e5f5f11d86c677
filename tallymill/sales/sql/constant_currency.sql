-- Uses: sales_with_local_amounts
WITH lines AS (
    SELECT
        *,
        IF(source_database || upper(currency) IN ('EUEUR', 'CNRMB'), upper(currency), NULL) AS restated
    FROM sales_with_local_amounts
)
SELECT
    kind, s.source_database, s.doc_num, seq_num, s.year_period, currency, revenue, cogs_usd,
    now.factor::DOUBLE AS current_rate,
    earlier.factor::DOUBLE AS prior_rate,
    CASE upper(currency) WHEN 'EUR' THEN 0.8547 WHEN 'RMB' THEN 7.1429 END::DOUBLE AS budget_rate,
    IF(restated IS NULL, revenue, local_revenue / nullif(prior_rate, 0)) AS revenue_prior,
    IF(restated IS NULL, cogs_usd, local_cogs / nullif(prior_rate, 0)) AS cogs_prior,
    IF(budget_rate IS NULL, revenue, local_revenue / budget_rate) AS revenue_budget,
    IF(budget_rate IS NULL, cogs_usd, local_cogs / budget_rate) AS cogs_budget,
    NOT (kind = 'SALES' AND u.doc_num IS NOT NULL) AS is_delivered
FROM lines s
LEFT JOIN lookups now
    ON now.list_name = 'avg_rate' AND now.code = restated AND now.year_period = s.year_period
LEFT JOIN lookups earlier
    ON earlier.list_name = 'avg_rate' AND earlier.code = restated
    AND earlier.year_period = s.year_period - 100
LEFT JOIN lookups u
    ON u.list_name = 'undelivered' AND u.source_database = s.source_database AND u.doc_num = s.doc_num
