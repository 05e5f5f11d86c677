-- Uses: raw_hr_employees
SELECT
    employee_id, first_name, last_name, business_unit_name, company_name, legal_entity_country,
    department_name, cost_center_code, job_level, job_title, employment_type, supervisor_name,
    try_strptime(regexp_extract(hire_date, '^\d\d/\d\d/\d{4}$'), '%m/%d/%Y')::DATE AS hire_date,
    try_strptime(regexp_extract(termination_date, '^\d\d/\d\d/\d{4}$'), '%m/%d/%Y')::DATE
        AS termination_date,
    try_strptime(regexp_extract(salary_adjustment_date, '^\S{20}$'), '%Y-%m-%dT%H:%M:%SZ')::DATE
        AS salary_adjustment_date,
    try_cast(regexp_extract(compensation_amount, '^ *([+-]?\d*\.?\d*) *$', 1) AS DECIMAL(18, 2))
        AS compensation_amount,
    compensation_currency,
    status_label
FROM raw_hr_employees
