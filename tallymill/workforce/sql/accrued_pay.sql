-- Looks up the record in force on every single day.
WITH records AS (
    FROM employments
    WHERE NOT coalesce(deleted, false) AND date_in_job IS NOT NULL
    QUALIFY employment_id = max(employment_id) OVER (PARTITION BY employee_id, date_in_job)
),
calendar AS (
    SELECT employee_id, DATE '2026-08-14' - unnest(range(DATE '2026-08-15' - first_day))::INT AS day
    FROM (SELECT employee_id, min(date_in_job) AS first_day FROM records GROUP BY ALL)
)
SELECT
    c.employee_id,
    year(day)::INT AS pay_year,
    IF(status_code = 'A', 'EARNING', 'BENEFIT') AS fact_type,
    IF(status_code = 'A', 'BASE_PAY', 'LEAVE') AS code,
    count(*) AS days,
    sum(annual_salary / dayofyear(make_date(year(day), 12, 31))) AS amount
FROM calendar c ASOF JOIN records r ON r.employee_id = c.employee_id AND day >= date_in_job
WHERE status_code IN ('A', 'L') AND day <= coalesce(termination_date, day)
    AND NOT coalesce(employee_deleted, false) AND pay_group IS DISTINCT FROM 'RETIRE'
GROUP BY ALL
