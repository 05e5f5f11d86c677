-- Uses: payment_discounts
WITH posted AS (
    SELECT * REPLACE (coalesce(trim(cust_name, ' '), '') AS cust_name)
    FROM payment_discounts
    WHERE year_period IS NOT NULL
),
takers AS (
    SELECT
        source_database,
        cust_name,
        first(terms ORDER BY year_period DESC, terms) FILTER (trim(terms, ' ') != '') AS terms,
        sum(discount_amt) AS total_amt
    FROM posted
    GROUP BY ALL
    HAVING total_amt != 0
),
months AS (
    SELECT
        1 AS level, source_database, cust_name, year_period, takers.terms,
        sum(discount_amt) AS discount_amt, total_amt
    FROM posted JOIN takers USING (source_database, cust_name)
    GROUP BY ALL
)
FROM months
UNION ALL
SELECT 0, NULL, NULL, year_period, NULL, sum(discount_amt), (SELECT sum(total_amt) FROM takers)
FROM months
GROUP BY year_period
