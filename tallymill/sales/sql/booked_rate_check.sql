-- Searches all rates for the nearest to each invoice, once for its own currency and once for that of its books.
-- Reads: erp_records as export_records
-- Uses: erp_records
WITH invoices AS MATERIALIZED (
    SELECT
        row_number() OVER () AS invoice,
        e.source_database,
        texts['System-ID'] AS system_id,
        try_cast(numbers['Invoice-Num'] AS DECIMAL(18, 0))::BIGINT AS invoice_num,
        dates['Invoice-Date'] AS invoice_date,
        texts['Invoice-Currency'] AS invoice_currency,
        s.category AS local_currency,
        try_cast(numbers['Invoice-Currency-Conversion-Rate'] AS DECIMAL(18, 8)) AS booked_rate
    FROM erp_records e LEFT JOIN lookups s ON s.list_name = 'source' AND s.source_database = e.source_database
    WHERE table_name = 'INVOICE_HDR' AND upper(texts['Cancelled']) IS DISTINCT FROM 'TRUE'
),
rates AS (
    SELECT
        source_database,
        texts['System-ID'] AS system_id,
        upper(texts['TO-CURRENCY']) AS currency,
        dates['DATE-EFFECTIVE'] AS rate_date,
        texts['EFFECTIVE-TIME'] AS entered,
        try_cast(numbers['EXCHANGE-RATE'] AS DECIMAL(18, 8)) AS quoted
    FROM erp_records
    WHERE table_name = 'GL_EXCH_RATE' AND upper(texts['FROM-CURRENCY']) = 'USD' AND currency != 'USD' AND quoted > 0
),
nearest AS (
    SELECT invoice, currency, quoted::DOUBLE AS per_dollar
    FROM invoices JOIN rates USING (source_database, system_id)
    WHERE abs(invoice_date - rate_date) <= 92
    QUALIFY row_number() OVER (
        PARTITION BY invoice, currency
        ORDER BY abs(invoice_date - rate_date), rate_date, entered DESC NULLS LAST, quoted DESC
    ) = 1
    UNION ALL
    SELECT invoice, 'USD', 1 FROM invoices
)
SELECT
    i.* EXCLUDE (invoice),
    CASE
        WHEN upper(invoice_currency) = local_currency THEN 1
        WHEN source_database = 'HK' THEN billed.per_dollar / home.per_dollar
        ELSE home.per_dollar / billed.per_dollar
    END AS expected_rate,
    booked_rate::DOUBLE / expected_rate - 1 AS deviation,
    CASE
        WHEN booked_rate IS NULL OR booked_rate <= 0 THEN 'NOT_BOOKED'
        WHEN expected_rate IS NULL THEN 'NO_RATE'
        WHEN abs(deviation) <= 0.05 THEN 'OK'
        WHEN abs(booked_rate::DOUBLE * expected_rate - 1) <= 0.05 THEN 'INVERTED'
        ELSE 'OFF'
    END AS status
FROM invoices i
LEFT JOIN nearest billed ON billed.invoice = i.invoice AND billed.currency = upper(invoice_currency)
LEFT JOIN nearest home ON home.invoice = i.invoice AND home.currency = local_currency
