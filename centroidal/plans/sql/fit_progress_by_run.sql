WITH
-- include: snapshot_status
, asked AS (
  SELECT run_id, coalesce(lower(trim(stop_rule, ' ' || chr(9) || chr(10) || chr(13))), 'nested') AS stop_rule,
    coalesce(tol, 0.1) AS tol
  FROM fit_runs
), runs AS (
  SELECT l.run_id, l.iteration, coalesce(a.stop_rule, 'nested') AS stop_rule, coalesce(a.tol, 0.1) AS tol,
    (SELECT count(DISTINCT s.iteration) FROM centroid_snapshots s WHERE s.run_id = l.run_id) AS stored
  FROM latest l LEFT JOIN asked a USING (run_id)
), moves AS (
  SELECT r.run_id, b.cluster_id,
    list_sum(list_transform(b.centroid, lambda x, i: (a.centroid[i] - x) * (a.centroid[i] - x))) AS m
  FROM runs r
  JOIN complete_sets c ON c.run_id = r.run_id AND c.iteration = r.iteration - 1 AND c.complete
  JOIN snap b ON b.run_id = r.run_id AND b.iteration = r.iteration
  JOIN snap a ON a.run_id = r.run_id AND a.iteration = r.iteration - 1 AND a.cluster_id = b.cluster_id
), shifts AS (
  SELECT run_id, list_reduce(list(m ORDER BY cluster_id), lambda s, x: sqrt(s + x), 0.0) AS nested, sqrt(sum(m)) AS l2
  FROM moves GROUP BY run_id
), progress AS (
  SELECT r.*, CASE r.stop_rule WHEN 'nested' THEN s.nested WHEN 'l2' THEN s.l2 END AS shift
  FROM runs r LEFT JOIN shifts s USING (run_id)
)
SELECT run_id, CAST(stored AS INTEGER) AS iterations_stored, CAST(iteration AS INTEGER) AS last_complete,
  stop_rule, tol, shift, shift <= tol AND NOT isnan(tol) AS reached
FROM progress
