-- Products with all their columns and their segment.
SELECT
    *,
    list_min([
        f.data_value FOR f IN custom_fields
        IF upper(f.program_id) = 'PRODFMNT' AND (
            (f.slot = 10 AND source_database IN ('US', 'EU'))
            OR (f.slot = 4 AND source_database IN ('CN', 'HK'))
        )
    ]) AS product_segment
FROM products
