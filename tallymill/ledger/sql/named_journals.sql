-- Journal headers with their period and the counterparty in their remark.
WITH phrases (name_order, kind_order, phrase, kind, pattern) AS (
    -- The kinds of remark that the ERP writes, and the pattern that finds the name in each.
    VALUES
        (1, 2, 'Supplier ', 'Supplier', 'Supplier\s+(.+)$'),
        (2, 1, 'Customer:', 'Customer', 'Customer:\s*(.+?),'),
        (3, 1, 'Cust Name ', 'Customer', 'Cust Name\s+(.+?),\s*Cust ID'),
        (4, 3, 'Payment Dt', 'Vendor', ',\s*([^,]+),\s*Payment Dt'),
        (5, 3, 'Voucher #', 'Vendor', '\d{2}/\d{2}/\d{4},\s*(.+?),\s*Reference\s+#')
),
journals AS (FROM doc_headers WHERE doc_type = 'JOURNAL'),
recognised AS (
    SELECT remark, arg_min(pattern, name_order) AS pattern, arg_min(kind, kind_order) AS kind
    FROM journals JOIN phrases ON contains(upper(remark), upper(phrase))
    GROUP BY remark
)
SELECT
    source_database, origin, journal_number, year_period,
    trim(regexp_extract(remark, pattern, 1), ' ') AS counterparty,
    kind AS counterparty_type
FROM journals LEFT JOIN recognised USING (remark)
