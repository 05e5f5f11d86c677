WITH sides AS (
    SELECT
        *,
        IF(upper(trim(credit_debit, ' ')) = 'DR', amount, NULL) AS debited,
        IF(upper(trim(credit_debit, ' ')) = 'CR', amount, NULL) AS credited
    FROM journal_lines
)
SELECT
    source_database, gl_acct_ptr, year_period,
    count(*) AS line_count,
    count(*) - count(debited) - count(credited) AS unsigned_count,
    coalesce(sum(debited), 0) AS debit,
    coalesce(sum(credited), 0) AS credit,
    debit - credit AS net,
    max(created_at) AS last_created_at
FROM sides
GROUP BY source_database, gl_acct_ptr, year_period
