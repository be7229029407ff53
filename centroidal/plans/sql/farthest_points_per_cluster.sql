WITH
-- include: snapshot_status
,
-- include: assigned_points
SELECT cluster_id, CAST(rank AS INTEGER) AS rank, row_id, sq_dist FROM (
  SELECT cluster_id, row_id, sq_dist,
    row_number() OVER (PARTITION BY cluster_id ORDER BY sq_dist DESC, row_id) AS rank FROM assigned
) WHERE rank <= 10
