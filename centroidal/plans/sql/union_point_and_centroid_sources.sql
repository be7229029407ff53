WITH
-- include: valid_points
SELECT 'point_rows' AS source_table, row_id, row_key, CAST(NULL AS VARCHAR) AS run_id,
  CAST(NULL AS INTEGER) AS iteration, CAST(NULL AS INTEGER) AS cluster_id, features FROM pts
UNION ALL
SELECT 'centroid_snapshots', NULL, NULL, run_id, iteration, cluster_id, centroid FROM centroid_snapshots
