-- Each employee's best job record. An entry is a label with whether it was deleted.
WITH best AS (
    FROM employments
    WHERE NOT coalesce(deleted, false)
    QUALIFY row_number() OVER (
        PARTITION BY employee_id
        ORDER BY list_position(['A', 'L'], status_code), date_in_job DESC, employment_id DESC
    ) = 1
),
entries AS (
    SELECT list_name, code, {'label': label, 'live': IF(deleted, NULL, label)} AS entry FROM lookups
)
SELECT
    *,
    first_name || ' ' || last_name AS full_name,
    termination_date IS NULL AS is_active,
    CASE time_code WHEN 'F' THEN 'Full Time' WHEN 'P' THEN 'Part Time' ELSE 'Unknown' END
        AS employment_type,
    (SELECT entry FROM entries WHERE list_name = 'company' AND code = company_code) AS company,
    (SELECT entry FROM entries WHERE list_name = 'job' AND code = job_code) AS job,
    (SELECT entry FROM entries WHERE list_name = 'location' AND code = location_code) AS site,
    (SELECT entry FROM entries WHERE list_name = 'org_1' AND code = org_1) AS unit_1,
    (SELECT entry FROM entries WHERE list_name = 'org_2' AND code = org_2) AS unit_2,
    (SELECT entry FROM entries WHERE list_name = 'org_3' AND code = org_3) AS unit_3,
    (SELECT entry FROM entries WHERE list_name = 'org_4' AND code = org_4) AS unit_4
FROM best
WHERE NOT coalesce(employee_deleted, false) AND pay_group != 'RETIRE'
