-- Uses: lots_with_sales
SELECT
    source_database, prod_pkg_code, facility, lot_code, kg, package_sold_kg, sold_kg,
    IF(sold_kg > 0, 12 * kg / sold_kg, NULL) AS months_on_hand
FROM lots_with_sales
