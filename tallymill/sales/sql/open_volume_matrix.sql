-- Uses: monthly_volumes
SELECT
    * EXCLUDE (kind),
    sum(kg) OVER (PARTITION BY level, product_name, prod_pkg_code, source_database, cust_name)
        AS total_kg
FROM monthly_volumes
WHERE kind = 'ORDER'
