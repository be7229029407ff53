WITH
-- include: snapshot_status
, rows_c AS (
  SELECT s.run_id, s.iteration, s.cluster_id, s.centroid
  FROM snap s JOIN complete_sets c USING (run_id, iteration) WHERE c.complete
), moves AS (
  SELECT b.run_id, b.iteration, b.cluster_id,
    list_reduce(list_transform(b.centroid, lambda x, i: (a.centroid[i] - x) * (a.centroid[i] - x)), lambda s, x: s + x) AS m
  FROM rows_c b JOIN rows_c a ON a.run_id = b.run_id AND a.iteration = b.iteration - 1 AND a.cluster_id = b.cluster_id
), sets AS (
  SELECT run_id, iteration, list(m ORDER BY cluster_id) AS ms FROM moves GROUP BY run_id, iteration
), shifts AS (
  SELECT run_id, iteration, list_reduce(ms, lambda s, x: sqrt(s + x), 0.0) AS shift_nested,
    sqrt(list_reduce(ms, lambda s, x: s + x, 0.0)) AS shift_l2 FROM sets
)
SELECT run_id, CAST(iteration AS INTEGER) AS iteration, shift_nested, shift_l2,
  shift_nested <= 0.1 AS converged_nested, shift_l2 <= 0.1 AS converged_l2 FROM shifts
