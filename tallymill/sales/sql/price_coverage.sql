-- Holds every span against all agreements of its customer and package.
-- Uses: stage_customer_prices
WITH prices AS (
    SELECT
        {source_database: s.source_database, cust_id: cust_id, prod_pkg_code: prod_pkg_code, currency: upper(currency)}
            AS terms,
        round(breaks_price_1::DOUBLE * u.factor / IF(upper(sale_um) = 'E', nullif(sale_measure, 0), 1), 6) AS agreed,
        coalesce(from_date, '-infinity') AS starts,
        coalesce(to_date + 1, 'infinity') AS lapses
    FROM stage_customer_prices s LEFT JOIN lookups u ON u.list_name = 'unit' AND u.code = upper(sale_um)
    WHERE starts < lapses AND cust_id IS NOT NULL AND prod_pkg_code IS NOT NULL AND currency IS NOT NULL
),
spans AS (
    SELECT terms, cut, lead(cut) OVER (PARTITION BY terms ORDER BY cut) AS next_cut
    FROM (SELECT DISTINCT terms, unnest([starts, lapses]) AS cut FROM prices)
    QUALIFY next_cut IS NOT NULL
),
counted AS (
    SELECT s.terms, cut, next_cut, count(starts) AS agreement_count, count(DISTINCT agreed) AS price_count
    FROM spans s LEFT JOIN prices p ON p.terms = s.terms AND starts <= cut AND cut < lapses
    GROUP BY ALL
)
SELECT
    terms.*,
    IF(isfinite(cut), cut, NULL) AS from_date,
    IF(isfinite(next_cut), next_cut - 1, NULL) AS to_date,
    agreement_count,
    price_count,
    CASE
        WHEN agreement_count = 0 THEN 'GAP'
        WHEN agreement_count = 1 THEN 'SINGLE'
        WHEN price_count > 1 THEN 'CONFLICT'
        ELSE 'REPEATED'
    END AS status
FROM counted
