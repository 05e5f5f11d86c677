-- Uses: labelled_employees, international_employees
SELECT
    'INTERNATIONAL' AS employee_source,
    employee_id,
    first_name || ' ' || last_name AS full_name,
    termination_date IS NULL AS is_active,
    job_title, employment_type, company_name, business_unit_name, department_name,
    NULL::TEXT AS location_name, legal_entity_country, NULL::TEXT AS pay_group, job_level,
    hire_date, termination_date, compensation_amount, compensation_currency
FROM international_employees
UNION ALL BY NAME
SELECT
    'DOMESTIC' AS employee_source,
    employee_id::TEXT AS employee_id,
    full_name, is_active, employment_type, pay_group, hire_date, termination_date,
    job.label AS job_title, company.label AS company_name, site.label AS location_name,
    'North America' AS business_unit_name,
    unit_4.label AS department_name
FROM labelled_employees
