WITH seeds AS (
  SELECT DISTINCT * FROM centroid_snapshots
  WHERE iteration = 0 AND NOT list_bool_or(list_transform(centroid, lambda x: x IS NULL))
), keyed AS (
  SELECT run_id, cluster_id, list_transform(centroid, lambda x: CASE WHEN x = 0 THEN 0.0 ELSE x END) AS centroid FROM seeds
)
SELECT run_id, list_sort(list(DISTINCT cluster_id)) AS cluster_ids, centroid
FROM keyed GROUP BY run_id, centroid HAVING count(DISTINCT cluster_id) >= 2
