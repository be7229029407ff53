WITH
-- include: snapshot_status
,
-- include: assigned_points
SELECT row_id, cluster_id, sq_dist FROM assigned
