-- Uses: stage_order_changes
WITH instants AS (
    SELECT
        source_database, table_name, unique_string, field_name,
        coalesce(update_ts, update_date::TIMESTAMP) AS valid_to,
        first(old_value ORDER BY old_value, update_by) AS value,
        first(update_by ORDER BY old_value, update_by) AS ended_by,
        count(*) AS change_count
    FROM stage_order_changes
    WHERE table_name || unique_string || field_name || coalesce(update_ts, update_date) IS NOT NULL
    GROUP BY ALL
)
SELECT
    source_database, table_name, unique_string, field_name,
    (row_number() OVER in_time)::INT AS version,
    lag(valid_to) OVER in_time AS valid_from,
    valid_to, value, ended_by, change_count,
    false AS is_current
FROM instants
WINDOW in_time AS (PARTITION BY source_database, table_name, unique_string, field_name ORDER BY valid_to)
UNION ALL
SELECT source_database, table_name, unique_string, field_name, count(*)::INT + 1, max(valid_to), NULL, NULL, NULL, 0, true
FROM instants
GROUP BY 1, 2, 3, 4
