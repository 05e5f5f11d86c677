-- Searches all earlier rates for each item, and divides in whole cents.
-- Reads: erp_records as export_records
-- Uses: erp_records
WITH items AS (
    SELECT
        row_number() OVER () AS item,
        source_database,
        texts['System-ID'] AS system_id,
        IF(table_name = 'AROPEN', 'AR', 'AP') AS ledger,
        IF(ledger = 'AR', texts['Ref-Num'], try_cast(numbers['Voucher-Number'] AS DECIMAL(18, 0))::VARCHAR) AS doc_num,
        IF(ledger = 'AR', dates['Ref-date'], dates['Invoice-Date']) AS doc_date,
        upper(texts['Entered-Currency']) AS currency,
        try_cast(IF(ledger = 'AR', numbers['Open-amt'], numbers['Open-Amount']) AS DECIMAL(30, 2))
            * IF(ledger = 'AR', IF(texts['Ref-type'] IN ('CM', 'CA'), -1, 1), IF(texts['Voucher-Type'] = 'DM', 1, -1))
            AS exposure
    FROM erp_records
    WHERE table_name = 'AROPEN'
        OR table_name = 'APINVHDR' AND upper(texts['Closed']) = 'FALSE' AND texts['Inv-Status'] != 'VOIDED'
),
rates AS (
    SELECT
        source_database,
        texts['System-ID'] AS system_id,
        upper(texts['TO-CURRENCY']) AS currency,
        dates['DATE-EFFECTIVE'] AS rate_date,
        texts['EFFECTIVE-TIME'] AS entered,
        try_cast(numbers['EXCHANGE-RATE'] AS DECIMAL(18, 8)) AS rate
    FROM erp_records WHERE table_name = 'GL_EXCH_RATE' AND upper(texts['FROM-CURRENCY']) = 'USD' AND rate > 0
),
valued AS (
    SELECT
        item, is_closing, rate,
        (valued_on - rate_date)::INT AS age,
        (rate::DECIMAL(30, 8) * 100000000)::HUGEINT AS divisor,
        sign(exposure) * (((abs(exposure) * 100)::HUGEINT * 200000000 + divisor) // (2 * divisor)) AS cents,
        try_cast(cents AS DECIMAL(20, 0)) * 0.01 AS usd
    FROM (SELECT *, unnest([false, true]) AS is_closing, unnest([doc_date, DATE '2026-08-14']) AS valued_on FROM items) i
    LEFT JOIN rates r
        ON r.source_database = i.source_database AND r.system_id = i.system_id AND r.currency = i.currency
        AND rate_date <= valued_on
    QUALIFY row_number() OVER (
        PARTITION BY item, is_closing ORDER BY rate_date DESC, entered DESC NULLS LAST, rate DESC
    ) = 1
)
SELECT
    i.* EXCLUDE (item),
    b.rate AS booked_rate, b.age AS booked_rate_age, b.usd AS booked_usd,
    c.rate AS closing_rate, c.age AS closing_rate_age, c.usd AS closing_usd,
    c.usd - b.usd AS unrealised_gain,
    CASE WHEN b.rate + c.rate IS NULL THEN 'NO_RATE' WHEN b.age > 31 OR c.age > 31 THEN 'STALE' ELSE 'VALUED' END AS status
FROM items i
JOIN valued b ON b.item = i.item AND NOT b.is_closing
JOIN valued c ON c.item = i.item AND c.is_closing
WHERE exposure != 0 AND currency IS DISTINCT FROM 'USD' AND (doc_date IS NULL OR doc_date <= DATE '2026-08-14')
