-- Uses: sales_and_orders
WITH lines AS (
    SELECT
        1 AS level,
        rank() OVER (ORDER BY invoice_date) AS position,
        source_database, order_num, order_date, invoice_date AS ship_date, sales_rep,
        cust_code, cust_name, product_code, product_name,
        coalesce(revenue, 0) AS revenue,
        coalesce(kg, 0) AS kg
    FROM sales_and_orders
    WHERE kind = 'ORDER'
)
FROM lines
UNION ALL BY NAME
SELECT 0 AS level, sum(COLUMNS('revenue|kg')) FROM lines HAVING count(*) > 0
