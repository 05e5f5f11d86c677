-- Uses: payment_discounts
SELECT
    source_database,
    rank() OVER (PARTITION BY source_database ORDER BY year_period DESC) AS position,
    year_period, cust_code, cust_name, terms, ref_num, payment_date, discount_amt,
    sum(discount_amt) OVER (PARTITION BY source_database) AS source_total
FROM payment_discounts
