WITH
-- include: snapshot_status
SELECT cluster_id, centroid, n FROM chosen
