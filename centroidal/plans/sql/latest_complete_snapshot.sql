WITH
-- include: snapshot_status
, best AS (
  SELECT run_id, iteration, stored_at FROM complete_sets WHERE complete
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY iteration DESC) = 1
)
SELECT r.run_id, k.k, b.iteration, b.stored_at,
  CAST(count(*) FILTER (WHERE c.complete) AS INTEGER) AS complete_iterations,
  CAST(max(c.iteration) AS INTEGER) AS last_iteration
FROM (SELECT DISTINCT run_id FROM centroid_snapshots) r
JOIN complete_sets c USING (run_id)
LEFT JOIN run_k k USING (run_id)
LEFT JOIN best b USING (run_id)
GROUP BY r.run_id, k.k, b.iteration, b.stored_at
