-- Uses: walked_paths
SELECT
    member_id AS entity_id, member_name AS entity_code, names[3] AS segment, name_path, depth, is_leaf
FROM walked_paths
WHERE dimension_type = 'Entity' AND names[2] = 'Segment'
QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY id_path, name_path) = 1
