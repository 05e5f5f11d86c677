-- The rows of hr_export_load, without the time of the load.
-- Uses: landed_records
SELECT
    fields[1] AS employee_id, fields[2] AS first_name, fields[3] AS last_name,
    fields[4] AS business_unit_name, fields[5] AS business_unit_code,
    fields[6] AS company_name, fields[7] AS company_code, fields[8] AS legal_entity_country,
    fields[9] AS department_name, fields[10] AS department_code,
    fields[11] AS cost_center_name, fields[12] AS cost_center_code,
    fields[13] AS address_district, fields[14] AS address_country,
    fields[15] AS termination_date, fields[16] AS hire_date,
    fields[17] AS job_level, fields[18] AS job_title, fields[19] AS employment_type,
    fields[20] AS supervisor_name, fields[21] AS compensation_amount,
    fields[22] AS compensation_currency, fields[23] AS salary_adjustment_date,
    fields[24] AS status_label,
    file_path AS source_file_path
FROM landed_records
WHERE file_path = 'hr/employees.csv'
