snap AS (SELECT DISTINCT * FROM centroid_snapshots),
raw_counts AS (SELECT run_id, iteration, count(*) AS rows FROM centroid_snapshots GROUP BY run_id, iteration),
run_k AS (
  SELECT run_id, count(DISTINCT cluster_id)::INTEGER AS k FROM centroid_snapshots
  WHERE iteration = 0 GROUP BY run_id
),
per_id AS (
  SELECT s.run_id, s.iteration, s.cluster_id, any_value(run_k.k) AS k, count(*) AS id_rows,
    sum(CASE WHEN len(centroid) <> 10 THEN 1 ELSE 0 END) AS w,
    sum(CASE WHEN NOT list_bool_and(list_transform(centroid, lambda x: coalesce(isfinite(x), false))) THEN 1 ELSE 0 END) AS v,
    max(stored_at) AS stored_at
  FROM snap s LEFT JOIN run_k USING (run_id)
  GROUP BY s.run_id, s.iteration, s.cluster_id
),
status AS (
  SELECT p.run_id, p.iteration, any_value(p.k) AS k, r.rows, r.rows - sum(id_rows) AS repeated_rows,
    coalesce(list_sort(list(cluster_id) FILTER (WHERE cluster_id >= 0 AND cluster_id < p.k)), []) AS present,
    coalesce(list_sort(list(cluster_id) FILTER (WHERE CASE WHEN p.k IS NULL THEN id_rows > 1
      ELSE cluster_id < 0 OR cluster_id >= p.k OR id_rows > 1 END)), []) AS extra_ids,
    sum(w) AS bad_width, sum(v) AS bad_values, max(stored_at) AS stored_at
  FROM per_id p JOIN raw_counts r USING (run_id, iteration)
  GROUP BY p.run_id, p.iteration, r.rows
),
status_full AS (
  SELECT *,
    CASE WHEN k >= 1 THEN list_filter(range(0, k), lambda x: NOT list_contains(present, x)) ELSE [] END AS missing_ids
  FROM status
),
complete_sets AS (
  SELECT *, coalesce(k >= 1, false) AND len(missing_ids) = 0 AND len(extra_ids) = 0
      AND bad_width = 0 AND bad_values = 0 AS complete
  FROM status_full
),
latest AS (
  SELECT run_id, max(iteration) FILTER (WHERE complete) AS iteration FROM complete_sets GROUP BY run_id
),
default_run AS (
  SELECT c.run_id, c.iteration, c.k FROM complete_sets c JOIN latest l USING (run_id, iteration)
  ORDER BY c.stored_at DESC, c.run_id LIMIT 1
),
chosen AS (
  SELECT s.cluster_id, s.centroid, s.n FROM snap s JOIN default_run d USING (run_id, iteration)
)
