-- Uses: monthly_volumes
SELECT
    product_name,
    prod_pkg_code,
    sum(IF(kind = 'SALES', kg, 0)) AS actual_kg,
    actual_kg / 12 AS avg_monthly_kg,
    sum(IF(kind = 'ORDER', kg, 0)) AS open_kg,
    sum(kg) AS total_kg
FROM monthly_volumes
WHERE level = 1
GROUP BY product_name, prod_pkg_code
