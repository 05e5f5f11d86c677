-- Searches all earlier rates for each invoice.
-- Reads: erp_records as export_records
-- Uses: erp_records
WITH invoices AS (
    SELECT
        row_number() OVER () AS invoice,
        source_database,
        texts['System-ID'] AS system_id,
        try_cast(numbers['Invoice-Num'] AS DECIMAL(18, 0))::BIGINT AS invoice_num,
        dates['Invoice-Date'] AS invoice_date,
        texts['Invoice-Currency'] AS invoice_currency
    FROM erp_records WHERE table_name = 'INVOICE_HDR'
),
rates AS (
    SELECT
        source_database,
        texts['System-ID'] AS system_id,
        upper(texts['TO-CURRENCY']) AS currency,
        dates['DATE-EFFECTIVE'] AS rate_date,
        texts['EFFECTIVE-TIME'] AS entered,
        try_cast(numbers['EXCHANGE-RATE'] AS DECIMAL(18, 8)) AS quoted
    FROM erp_records WHERE table_name = 'GL_EXCH_RATE' AND upper(texts['FROM-CURRENCY']) = 'USD' AND quoted > 0
)
SELECT
    i.* EXCLUDE (invoice),
    CASE WHEN upper(invoice_currency) = 'USD' THEN 'USD' WHEN quoted IS NULL THEN 'NO_RATE' ELSE 'FOUND' END AS status,
    IF(status = 'USD', 1, quoted)::DECIMAL(18, 8) AS rate,
    rate_date,
    (invoice_date - rate_date)::INT AS rate_age
FROM invoices i
LEFT JOIN rates r
    ON r.source_database = i.source_database AND r.system_id = i.system_id
    AND currency = upper(invoice_currency) AND currency != 'USD' AND rate_date <= invoice_date
QUALIFY row_number() OVER (PARTITION BY invoice ORDER BY rate_date DESC, entered DESC NULLS LAST, quoted DESC) = 1
