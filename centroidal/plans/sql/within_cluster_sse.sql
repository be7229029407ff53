WITH
-- include: snapshot_status
,
-- include: assigned_points
SELECT c.cluster_id, count(a.row_id) AS n, coalesce(sum(a.sq_dist), 0.0) AS sse,
  CASE WHEN count(a.row_id) > 0 THEN sum(a.sq_dist) / count(a.row_id) END AS mean_sq_dist,
  max(a.sq_dist) AS max_sq_dist
FROM chosen c LEFT JOIN assigned a USING (cluster_id) GROUP BY c.cluster_id
