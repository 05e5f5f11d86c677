-- Uses: sales_with_local_amounts
SELECT * EXCLUDE (division, local_revenue, local_cogs) FROM sales_with_local_amounts
