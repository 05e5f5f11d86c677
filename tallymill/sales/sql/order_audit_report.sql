-- Uses: order_audit
WITH lines AS (
    SELECT
        2 AS level,
        source_database,
        rank() OVER (PARTITION BY source_database ORDER BY created_date)::INT AS position,
        created_date, created_by, cust_name, order_num,
        1::BIGINT AS line_count,
        coalesce(revenue, 0) AS revenue,
        coalesce(kg, 0) AS kg
    FROM order_audit
)
FROM lines
UNION ALL BY NAME
SELECT
    (1 - grouping(source_database))::INT AS level,
    source_database,
    count(*) AS line_count,
    sum(COLUMNS('revenue|kg'))
FROM lines
GROUP BY ROLLUP (source_database)
HAVING count(*) > 0
