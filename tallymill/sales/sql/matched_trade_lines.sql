-- Trade lines in scope, with every column that valuing them needs.
-- Uses: weighed_trade_lines, segmented_products
SELECT
    l.*,
    IF(l.doc_type = 'ORDER', h.doc_num, o.doc_num) AS order_num,
    IF(l.doc_type = 'ORDER', h.doc_date, o.doc_date) AS order_date,
    h.doc_date, h.ship_date, h.year_period AS posting_period, h.ref_type, h.remark,
    h.currency, h.currency_rate, h.cogs_rate, h.cancelled AS header_cancelled,
    h.created_by, h.created_date, h.created_date_time,
    c.party_code AS cust_code, c.party_name AS cust_name, c.sales_rep,
    IF(c.group_id != '', c.group_id, c.party_name) AS cust_group,
    p.product_code, p.product_name, p.product_segment, p.unified_code, p.category, p.dry_pct,
    country.label AS country_name,
    source.label AS division,
    source.category AS home_currency,
    coalesce(
        (
            SELECT first(r.label ORDER BY r.code, r.label)
            FROM lookups r
            WHERE r.list_name = 'segment_rule'
                AND (r.source_database IS NULL OR r.source_database = l.source_database)
                AND (r.category IS NULL OR r.category = upper(p.product_class))
                AND (r.detail IS NULL OR r.detail = upper(c.industry_code))
        ),
        IF(l.doc_type = 'INVOICE', 'OTHER', NULL)
    ) AS segment
FROM weighed_trade_lines l
JOIN doc_headers h USING (source_database, doc_type, doc_num)
JOIN parties c
    ON c.source_database = l.source_database AND c.party_key = h.party_key
    AND c.party_type = 'CUSTOMER'
JOIN segmented_products p ON p.source_database = l.source_database AND p.product_key = l.product_key
JOIN lookups country
    ON country.list_name = 'country' AND country.source_database = l.source_database
    AND country.code = IF(l.doc_type = 'ORDER', c.country, h.shipto_country)
LEFT JOIN lookups source ON source.list_name = 'source' AND source.source_database = l.source_database
LEFT JOIN doc_headers o
    ON o.doc_type = 'ORDER' AND o.source_database = l.source_database
    AND o.doc_num = IF(l.doc_type = 'INVOICE', h.order_num, NULL)
WHERE (l.doc_type = 'ORDER' OR o.doc_num IS NOT NULL)
    AND upper(c.cust_division) IN (SELECT code FROM lookups WHERE list_name = 'sales_division')
    AND upper(p.product_class) IN (SELECT code FROM lookups WHERE list_name = 'sales_class')
