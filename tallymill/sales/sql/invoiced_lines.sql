-- Uses: valued_invoice_lines
SELECT
    source_database, doc_num, seq_num, order_num, year_period, invoice_date, cust_code,
    product_code, segment, currency, shipped_kg, kg, dry_kg, price_per_kg, cost_per_kg, usd_rate,
    revenue, cogs_usd, profit, local_revenue, local_cogs, local_profit_per_kg
FROM valued_invoice_lines
