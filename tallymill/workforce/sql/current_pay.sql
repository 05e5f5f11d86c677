SELECT employee_id, employment_id, date_in_job, annual_salary
FROM employments
WHERE status_code = 'A' AND NOT coalesce(deleted, false)
QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY date_in_job DESC, employment_id DESC) = 1
