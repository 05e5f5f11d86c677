WITH split AS (
    SELECT
        source_database,
        code AS gl_acct_ptr,
        category AS account_type,
        trim(label, ' ') AS number,
        CASE
            WHEN source_database = 'EU' THEN 8
            WHEN source_database IN ('CN', 'HK') THEN 5
            WHEN source_database IN ('US', 'CL') THEN 4
        END AS width,
        IF(width > 0, number[1:2], NULL) AS seg_1,
        IF(width > 0, number[3:4], NULL) AS seg_2,
        substr(number, 5, width) AS seg_3,
        substr(number, 5 + width, 4) AS seg_4,
        IF(width > 0, concat_ws('-', seg_1, seg_2, seg_3, seg_4), number) AS account_num
    FROM lookups
    WHERE list_name = 'account' AND number != '' AND number[1] != '%'
),
mapped AS (
    SELECT
        s.*,
        min(m.label) FILTER (m.list_name = 'account_map') AS group_account,
        min(m.label) FILTER (m.list_name = 'center_map') AS own_center
    FROM split s
    LEFT JOIN lookups m
        ON m.source_database = s.source_database
        AND replace(m.code, '-', '') = replace(account_num, '-', '')
    GROUP BY ALL
),
centred AS (
    SELECT
        *,
        coalesce(
            own_center,
            (
                SELECT first(label ORDER BY length(code) DESC) FROM lookups
                WHERE list_name = 'center_fallback' AND starts_with(group_account, code)
            ),
            'CC_MISSING'
        ) AS cost_center
    FROM mapped
)
SELECT
    c.* EXCLUDE (number, width, own_center),
    a.label AS section,
    a.category AS statement,
    f.label AS center_function
FROM centred c
LEFT JOIN lookups a ON a.list_name = 'account_tree' AND a.code = group_account
LEFT JOIN lookups f ON f.list_name = 'center_tree' AND f.code = cost_center
