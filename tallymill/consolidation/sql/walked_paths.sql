-- Every path from a root, walked down one edge at a time.
WITH RECURSIVE edges AS (
    FROM hierarchy_edges WHERE ingested_at = (SELECT max(ingested_at) FROM hierarchy_edges)
),
walk AS (
    SELECT
        dimension_type, child_id AS member_id, child_name AS member_name, aggregation,
        0 AS depth,
        child_id::TEXT AS id_path,
        child_name AS name_path,
        lpad(sibling_sort_order::TEXT, 20, '0') AS sort_path,
        [child_id] AS ids,
        [child_name] AS names
    FROM edges
    WHERE parent_id = -2
    UNION ALL
    SELECT
        e.dimension_type, child_id, child_name, e.aggregation,
        depth + 1,
        id_path || '>' || child_id,
        name_path || ' > ' || child_name,
        sort_path || '~' || lpad(sibling_sort_order::TEXT, 20, '0'),
        list_append(ids, child_id),
        list_append(names, child_name)
    FROM walk w JOIN edges e ON e.dimension_type = w.dimension_type AND parent_id = member_id
    WHERE NOT list_contains(ids, child_id)
)
SELECT
    *,
    NOT EXISTS (
        FROM edges e WHERE e.dimension_type = walk.dimension_type AND parent_id = member_id
    ) AS is_leaf
FROM walk
