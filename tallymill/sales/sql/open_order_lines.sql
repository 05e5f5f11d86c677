-- Uses: valued_order_lines
SELECT
    source_database, order_num, seq_num, order_date, ship_date, year_period, cust_code,
    product_code, segment, currency, kg, price_per_kg, cost_per_kg, revenue, cogs_usd, profit,
    local_revenue, local_cogs
FROM valued_order_lines
WHERE is_open
