WITH
-- include: snapshot_status
SELECT cluster_id, centroid FROM chosen
