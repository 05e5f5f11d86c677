-- Uses: monthly_volumes
SELECT
    level, product_name, prod_pkg_code, source_database, cust_name,
    sum(IF(year_month = 202509, kg, 0)) AS kg_202509,
    sum(IF(year_month = 202510, kg, 0)) AS kg_202510,
    sum(IF(year_month = 202511, kg, 0)) AS kg_202511,
    sum(IF(year_month = 202512, kg, 0)) AS kg_202512,
    sum(IF(year_month = 202601, kg, 0)) AS kg_202601,
    sum(IF(year_month = 202602, kg, 0)) AS kg_202602,
    sum(IF(year_month = 202603, kg, 0)) AS kg_202603,
    sum(IF(year_month = 202604, kg, 0)) AS kg_202604,
    sum(IF(year_month = 202605, kg, 0)) AS kg_202605,
    sum(IF(year_month = 202606, kg, 0)) AS kg_202606,
    sum(IF(year_month = 202607, kg, 0)) AS kg_202607,
    sum(IF(year_month = 202608, kg, 0)) AS kg_202608,
    sum(kg) AS total_kg
FROM monthly_volumes
WHERE kind = 'SALES'
GROUP BY ALL
