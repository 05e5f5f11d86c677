-- Uses: erp_records
WITH netted AS (
    SELECT
        *,
        [
            coalesce(try_cast(numbers['Debit' || suffix] AS DECIMAL(18, 2)), 0)::DECIMAL(19, 2)
            - coalesce(try_cast(numbers['Credit' || suffix] AS DECIMAL(18, 2)), 0)
            FOR suffix IN ['-Fwd'] || ['s@' || n FOR n IN range(1, 14)]
        ]::DECIMAL(19, 2)[] AS net
    FROM erp_records
    WHERE table_name = 'GL_DATA'
)
SELECT
    source_database,
    field['System-ID'] AS system_id,
    field['GL-Acct-Ptr'] AS gl_acct_ptr,
    try_cast(numbers['GL-Year'] AS INT) AS fiscal_year,
    net[1] AS per_0, net[2] AS per_1, net[3] AS per_2, net[4] AS per_3, net[5] AS per_4,
    net[6] AS per_5, net[7] AS per_6, net[8] AS per_7, net[9] AS per_8, net[10] AS per_9,
    net[11] AS per_10, net[12] AS per_11, net[13] AS per_12, net[14] AS per_13
FROM netted
WHERE fiscal_year > 2021 AND fiscal_year = try_cast(numbers['GL-Year'] AS DOUBLE)
