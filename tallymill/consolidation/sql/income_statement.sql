-- Uses: income_detail
WITH to_date AS (
    SELECT
        entity_id, account_id, scenario_id, time_period,
        (time_period[:4] || lpad(time_period[6:], 2, '0'))::INT AS period_key,
        account_code,
        sum(amount) AS ytd_amount
    FROM income_detail
    WHERE regexp_full_match(time_period, '\d{4}M([1-9]|10|11|12)')
    GROUP BY ALL
)
SELECT
    *,
    ytd_amount - lag(ytd_amount, 1, 0) OVER (
        PARTITION BY entity_id, account_id, scenario_id, time_period[:4] ORDER BY period_key
    ) AS amount
FROM to_date
