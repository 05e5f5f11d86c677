-- Uses: whole_ledger
WITH journals AS (
    SELECT l.source_database, journal_number, coalesce(sum(signed_amount), 0)::DECIMAL(38, 2) AS journal_amount
    FROM whole_ledger l JOIN lookups a ON a.list_name = 'absorption_account' AND a.code = account_num
    WHERE l.year_period >= 202501
    GROUP BY ALL
),
weights AS (
    SELECT
        r.source_database, journal_number, prod_pkg_code,
        (quantity * 10000)::HUGEINT * (IF(upper(qty_um) = 'E', k.factor, 1)::DECIMAL(38, 8) * 100000000)::HUGEINT
            AS above,
        nullif((coalesce(u.factor, 1)::DECIMAL(38, 8) * 1000000000)::HUGEINT, 0) AS below
    FROM stock_records r
    LEFT JOIN lookups k
        ON k.list_name = 'packaging' AND k.source_database = r.source_database AND k.code = packaging_code
    LEFT JOIN lookups u ON u.list_name = 'unit' AND u.code = upper(IF(upper(qty_um) = 'E', k.label, qty_um))
    WHERE record_type = 'RECEIPT'
),
packages AS (
    SELECT
        source_database, journal_number, prod_pkg_code,
        sum(sign(above) * sign(below) * ((2 * abs(above) + abs(below)) // (2 * abs(below)))) AS grams
    FROM weights GROUP BY ALL HAVING grams > 0
),
claims AS (
    SELECT
        *,
        (abs(journal_amount) * 100)::HUGEINT AS cents,
        cents * grams // sum(grams) OVER journal AS rounded,
        cents * grams % sum(grams) OVER journal AS remainder
    FROM journals LEFT JOIN packages USING (source_database, journal_number)
    WINDOW journal AS (PARTITION BY source_database, journal_number)
),
shares AS (
    SELECT
        *,
        row_number() OVER (journal ORDER BY remainder DESC, prod_pkg_code) <= cents - sum(rounded) OVER journal AS gains
    FROM claims
    WINDOW journal AS (PARTITION BY source_database, journal_number)
)
SELECT
    source_database, journal_number, prod_pkg_code,
    (grams::DECIMAL(35, 0) * 0.001)::DECIMAL(38, 3) AS kg,
    journal_amount,
    ((sign(journal_amount) * coalesce(rounded + gains::INT, cents))::DECIMAL(35, 0) * 0.01)::DECIMAL(38, 2) AS allocated,
    grams IS NULL AS unallocated
FROM shares
