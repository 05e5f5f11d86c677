-- Closing balances in dollars, each with its leaf account on either statement.
-- Uses: translated_facts, account_dimension
WITH leaves AS (
    SELECT account_id, account_code, statement_type, bs_section, id_path
    FROM account_dimension
    WHERE is_leaf
    QUALIFY row_number() OVER (
        PARTITION BY account_id, statement_type ORDER BY id_path, account_code, bs_section
    ) = 1
)
SELECT *, IF(account_code LIKE '4%', 1, -1) * amount_usd AS signed_usd
FROM translated_facts JOIN leaves USING (account_id)
WHERE flow_name = 'EndBalLoad' AND data_type_name != 'CFStmt_Calc' AND amount_usd IS NOT NULL
