-- Uses: new_orders
SELECT
    source_database,
    order_num,
    min(created_ts) AS created_ts,
    count(*) AS line_count,
    coalesce(sum(revenue), 0) AS revenue,
    coalesce(sum(kg), 0) AS kg
FROM new_orders
GROUP BY ALL
