-- Uses: balance_sheet
WITH reached AS (
    SELECT *, string_split(id_path, '>') AS ids, unnest(range(3, len(ids)))::INT AS depth
    FROM balance_sheet
)
SELECT
    entity_id, scenario_id, time_period,
    array_to_string(ids[:depth + 1], '>') AS node_path,
    ids[depth + 1]::BIGINT AS member_id,
    depth,
    sum(amount) AS amount,
    count(*) AS leaf_count
FROM reached
GROUP BY ALL
