-- Uses: erp_records
SELECT
    source_database,
    texts['Cust-ID'] AS cust_id,
    texts['Product-Code'] AS product_code,
    texts['Prod-Pkg-Code'] AS prod_pkg_code,
    try_cast(numbers['Sale-Measure'] AS DECIMAL(18, 2)) AS sale_measure,
    texts['Sale-UM'] AS sale_um,
    texts['Currency'] AS currency,
    dates['From-Date'] AS from_date,
    dates['To-Date'] AS to_date,
    CASE upper(texts['Current-Price']) WHEN 'YES' THEN true WHEN 'NO' THEN false END
        AS current_price,
    CASE
        WHEN upper(texts['Active']) IN ('YES', 'Y', 'TRUE', 'T', '1') THEN true
        WHEN upper(texts['Active']) IN ('NO', 'N', 'FALSE', 'F', '0') THEN false
    END AS active,
    try_cast(numbers['Breaks-Price@1'] AS DECIMAL(38, 4)) AS breaks_price_1,
    try_cast(numbers['Breaks-Price@2'] AS DECIMAL(38, 4)) AS breaks_price_2,
    try_cast(numbers['Breaks-Price@3'] AS DECIMAL(38, 4)) AS breaks_price_3
FROM erp_records
WHERE table_name = 'CUST_PROD_PRICE'
