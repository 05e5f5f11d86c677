SELECT DISTINCT
    lower(trim(regexp_replace(code, '["\t]', '', 'g'), ' ')) AS cust_group,
    label AS team,
    category AS focus
FROM lookups
WHERE list_name = 'team'
