WITH
-- include: snapshot_status
,
-- include: assigned_points
, ranked AS (
  SELECT row_id, cluster_id, sq_dist,
    row_number() OVER (PARTITION BY row_id ORDER BY sq_dist, cluster_id) AS r FROM dists
)
SELECT a.row_id, a.cluster_id AS nearest_id, a.sq_dist AS nearest_sq_dist,
  b.cluster_id AS second_id, b.sq_dist AS second_sq_dist, b.sq_dist - a.sq_dist AS margin
FROM ranked a JOIN ranked b ON a.row_id = b.row_id AND a.r = 1 AND b.r = 2
