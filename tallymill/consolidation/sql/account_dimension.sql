-- Uses: walked_paths
SELECT
    member_id AS account_id, member_name AS account_code, depth, is_leaf, id_path, sort_path,
    names[3] AS statement_type, names[4] AS bs_section,
    ids[1] AS level_0_id, names[1] AS level_0_name, ids[2] AS level_1_id, names[2] AS level_1_name,
    ids[3] AS level_2_id, names[3] AS level_2_name, ids[4] AS level_3_id, names[4] AS level_3_name,
    ids[5] AS level_4_id, names[5] AS level_4_name, ids[6] AS level_5_id, names[6] AS level_5_name,
    ids[7] AS level_6_id, names[7] AS level_6_name, ids[8] AS level_7_id, names[8] AS level_7_name,
    ids[9] AS level_8_id, names[9] AS level_8_name,
    ids[10] AS level_9_id, names[10] AS level_9_name,
    ids[11] AS level_10_id, names[11] AS level_10_name,
    ids[12] AS level_11_id, names[12] AS level_11_name,
    ids[13] AS level_12_id, names[13] AS level_12_name,
    ids[14] AS level_13_id, names[14] AS level_13_name
FROM walked_paths
WHERE dimension_type = 'Account'
