-- Uses: labelled_employees
SELECT
    employee_id, full_name, is_active, status_code, employment_type, pay_group,
    company.label AS company_name, job.live AS job_title, site.live AS location_name,
    unit_1.live AS org_1_name, unit_2.live AS org_2_name,
    unit_3.live AS org_3_name, unit_4.live AS org_4_name,
    supervisor_id, hire_date, date_in_job, termination_date
FROM labelled_employees
