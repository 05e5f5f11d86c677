-- Uses: aged_items
WITH totals AS (
    SELECT
        ledger,
        (1 - grouping(source_database))::INT AS level,
        source_database,
        sum(IF(bucket = 'DUE_LATER', usd, 0)) AS due_later,
        sum(IF(bucket = 'DUE_SOON', usd, 0)) AS due_soon,
        sum(IF(bucket = 'LATE_30', usd, 0)) AS late_30,
        sum(IF(bucket = 'LATE_60', usd, 0)) AS late_60,
        sum(IF(bucket = 'LATE_90', usd, 0)) AS late_90,
        sum(IF(bucket = 'LATE_OVER_90', usd, 0)) AS late_over_90,
        sum(IF(bucket IS NULL, usd, 0)) AS unbucketed,
        sum(IF(bucket IS NULL, 0, usd)) AS total_usd,
        IF(abs(total_usd) < 0.005, NULL, total_usd) AS base
    FROM (SELECT *, coalesce(open_usd, 0) AS usd FROM aged_items)
    GROUP BY ledger, ROLLUP (source_database)
)
SELECT
    * EXCLUDE (base),
    COLUMNS('^(?:due|late)_.*') / base AS "share_\0",
    (total_usd - due_later - due_soon) / base AS past_due_share
FROM totals
