-- Uses: new_orders
WITH lines AS (
    SELECT
        2 AS level,
        source_database,
        rank() OVER (PARTITION BY source_database ORDER BY ship_date DESC)::INT AS position,
        order_num, cust_name, product_code, ship_date,
        coalesce(revenue, 0) AS revenue,
        coalesce(kg, 0) AS kg
    FROM new_orders
)
FROM lines
UNION ALL BY NAME
SELECT (1 - grouping(source_database))::INT AS level, source_database, sum(COLUMNS('revenue|kg'))
FROM lines
GROUP BY ROLLUP (source_database)
HAVING count(*) > 0
