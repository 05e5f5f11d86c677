SELECT
    source_database,
    party_key AS cust_key,
    party_code AS cust_code,
    party_name AS cust_name,
    coalesce(group_id, party_name) AS cust_group,
    sales_rep,
    list_min([
        f.data_value FOR f IN custom_fields
        IF f.program_id = 'Custfmnt' AND f.slot = CASE source_database WHEN 'US' THEN 3 ELSE 1 END
    ]) AS cust_segment
FROM parties
WHERE party_type = 'CUSTOMER'
UNION ALL
SELECT 'CN', NULL, '99999', 'Budget Placeholder', 'PLANNED GROWTH', NULL, 'GROWTH'
