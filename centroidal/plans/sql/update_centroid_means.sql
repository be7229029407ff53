WITH
-- include: snapshot_status
,
-- include: assigned_points
, means AS (
  SELECT cluster_id, count(*) AS n,
    [avg(features[1]), avg(features[2]), avg(features[3]), avg(features[4]), avg(features[5]),
     avg(features[6]), avg(features[7]), avg(features[8]), avg(features[9]), avg(features[10])] AS mean
  FROM assigned GROUP BY cluster_id
)
SELECT c.cluster_id, coalesce(m.n, 0) AS n, CASE WHEN m.n > 0 THEN m.mean ELSE c.centroid END AS centroid
FROM chosen c LEFT JOIN means m USING (cluster_id)
