-- Uses: stage_cube_facts
WITH merged AS (
    SELECT *, 'KEPT' AS action FROM cube_facts ANTI JOIN stage_cube_facts USING (time_period)
    UNION ALL BY NAME
    SELECT *, IF(time_period IN (SELECT time_period FROM cube_facts), 'REPLACED', 'ADDED') AS action
    FROM stage_cube_facts
)
SELECT
    time_period, entity_id, currency, action, count(*) AS row_count, coalesce(sum(amount), 0) AS amount
FROM merged
GROUP BY ALL
