-- Uses: segmented_products
SELECT
    source_database, product_key, product_code, product_name, product_class, product_division,
    product_segment
FROM segmented_products
