-- Uses: walked_paths
SELECT * EXCLUDE (ids, names) FROM walked_paths
