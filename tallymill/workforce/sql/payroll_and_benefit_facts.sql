-- Counts benefit cover by listing every single covered day.
WITH records AS (FROM payroll_records WHERE NOT coalesce(deleted, false) AND NOT coalesce(voided, false)),
pays AS (FROM records WHERE record_type = 'PAY'),
covered AS (
    SELECT *, start_date + unnest(range(least(stop_date, DATE '2026-08-14') - start_date + 1))::INT AS day
    FROM records WHERE record_type = 'ELECTION'
),
facts AS (
    SELECT
        'PAYROLL' AS fact, employee_id, year(pay_date)::INT AS year, NULL AS code, count(*) AS record_count,
        sum(gross_pay) AS amount, sum(tax_amount) AS tax_amount, sum(net_pay) AS net_pay, NULL AS hours,
        NULL AS employer_amount, NULL AS covered_days, NULL AS dependents
    FROM pays GROUP BY 2, 3
    UNION ALL
    SELECT
        l.line_type, p.employee_id, year(p.pay_date)::INT, l.code, count(*), sum(l.amount), NULL, NULL, sum(l.hours),
        sum(l.employer_amount), NULL, NULL
    FROM records l JOIN pays p ON p.record_id = l.pay_id
    WHERE l.record_type = 'LINE' AND l.line_type IN ('EARNING', 'DEDUCTION')
    GROUP BY 1, 2, 3, 4
    UNION ALL
    SELECT
        'BENEFIT', employee_id, year(day)::INT, plan_code, count(DISTINCT record_id), NULL, NULL, NULL, NULL, NULL,
        count(DISTINCT day)::INT, count(DISTINCT dependent_id)
    FROM covered GROUP BY 2, 3, 4
)
SELECT *, coalesce(employee_id IN (SELECT employee_id FROM employments), false) AS known_employee FROM facts
