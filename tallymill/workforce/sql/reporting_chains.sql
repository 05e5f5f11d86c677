-- Uses: domestic_employees
WITH RECURSIVE chains AS (
    SELECT e.employee_id, [e.employee_id] AS ids
    FROM domestic_employees e ANTI JOIN domestic_employees s ON s.employee_id = e.supervisor_id
    UNION ALL
    SELECT e.employee_id, list_append(ids, e.employee_id)
    FROM chains c JOIN domestic_employees e ON e.supervisor_id = c.employee_id
),
spans AS (
    SELECT employee_id, count(*) - 1 AS total_reports
    FROM (SELECT unnest(ids) AS employee_id FROM chains)
    GROUP BY ALL
)
SELECT
    employee_id,
    ids[1] AS top_id,
    (len(ids) - 1)::INT AS depth,
    array_to_string(ids, '>') AS id_path,
    (SELECT count(*) FROM domestic_employees r WHERE r.supervisor_id = e.employee_id) AS direct_reports,
    total_reports
FROM domestic_employees e LEFT JOIN chains USING (employee_id) LEFT JOIN spans USING (employee_id)
