WITH
-- include: valid_points
, seeds AS (
  SELECT CAST(row_number() OVER (ORDER BY row_key) - 1 AS INTEGER) AS cluster_id, features AS centroid
  FROM valid_pts ORDER BY row_key LIMIT 4
)
, c0 AS (SELECT cluster_id, CAST(NULL AS BIGINT) AS n, centroid FROM seeds)
, d1 AS (
  SELECT v.row_id, v.features, c.cluster_id, list_reduce(list_transform(v.features, lambda x, i: (x - c.centroid[i]) * (x - c.centroid[i])), lambda s, x: s + x) AS d FROM valid_pts v, c0 c
), a1 AS (
  SELECT * FROM d1 QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY d, cluster_id) = 1
), m1 AS (
  SELECT cluster_id, count(*) AS n, [avg(features[1]), avg(features[2]), avg(features[3]), avg(features[4]), avg(features[5]), avg(features[6]), avg(features[7]), avg(features[8]), avg(features[9]), avg(features[10])] AS mean
  FROM a1 GROUP BY cluster_id
), c1 AS (
  SELECT c.cluster_id, coalesce(m.n, 0) AS n, CASE WHEN m.n > 0 THEN m.mean ELSE c.centroid END AS centroid
  FROM c0 c LEFT JOIN m1 m USING (cluster_id)
), s1 AS (
  SELECT 1 AS it, list_reduce(list(list_reduce(list_transform(a.centroid, lambda x, i: (x - b.centroid[i]) * (x - b.centroid[i])), lambda s, x: s + x) ORDER BY a.cluster_id), lambda s, x: sqrt(s + x), 0.0) AS shift
  FROM c0 a JOIN c1 b USING (cluster_id)
)
, d2 AS (
  SELECT v.row_id, v.features, c.cluster_id, list_reduce(list_transform(v.features, lambda x, i: (x - c.centroid[i]) * (x - c.centroid[i])), lambda s, x: s + x) AS d FROM valid_pts v, c1 c
), a2 AS (
  SELECT * FROM d2 QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY d, cluster_id) = 1
), m2 AS (
  SELECT cluster_id, count(*) AS n, [avg(features[1]), avg(features[2]), avg(features[3]), avg(features[4]), avg(features[5]), avg(features[6]), avg(features[7]), avg(features[8]), avg(features[9]), avg(features[10])] AS mean
  FROM a2 GROUP BY cluster_id
), c2 AS (
  SELECT c.cluster_id, coalesce(m.n, 0) AS n, CASE WHEN m.n > 0 THEN m.mean ELSE c.centroid END AS centroid
  FROM c1 c LEFT JOIN m2 m USING (cluster_id)
), s2 AS (
  SELECT 2 AS it, list_reduce(list(list_reduce(list_transform(a.centroid, lambda x, i: (x - b.centroid[i]) * (x - b.centroid[i])), lambda s, x: s + x) ORDER BY a.cluster_id), lambda s, x: sqrt(s + x), 0.0) AS shift
  FROM c1 a JOIN c2 b USING (cluster_id)
)
, d3 AS (
  SELECT v.row_id, v.features, c.cluster_id, list_reduce(list_transform(v.features, lambda x, i: (x - c.centroid[i]) * (x - c.centroid[i])), lambda s, x: s + x) AS d FROM valid_pts v, c2 c
), a3 AS (
  SELECT * FROM d3 QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY d, cluster_id) = 1
), m3 AS (
  SELECT cluster_id, count(*) AS n, [avg(features[1]), avg(features[2]), avg(features[3]), avg(features[4]), avg(features[5]), avg(features[6]), avg(features[7]), avg(features[8]), avg(features[9]), avg(features[10])] AS mean
  FROM a3 GROUP BY cluster_id
), c3 AS (
  SELECT c.cluster_id, coalesce(m.n, 0) AS n, CASE WHEN m.n > 0 THEN m.mean ELSE c.centroid END AS centroid
  FROM c2 c LEFT JOIN m3 m USING (cluster_id)
), s3 AS (
  SELECT 3 AS it, list_reduce(list(list_reduce(list_transform(a.centroid, lambda x, i: (x - b.centroid[i]) * (x - b.centroid[i])), lambda s, x: s + x) ORDER BY a.cluster_id), lambda s, x: sqrt(s + x), 0.0) AS shift
  FROM c2 a JOIN c3 b USING (cluster_id)
)
, shifts AS (SELECT * FROM s1 UNION ALL SELECT * FROM s2 UNION ALL SELECT * FROM s3)
, stop AS (SELECT coalesce(min(it) FILTER (WHERE shift <= 0.1), 3) AS it FROM shifts)
, final AS (SELECT 1 AS it, * FROM c1 UNION ALL SELECT 2, * FROM c2 UNION ALL SELECT 3, * FROM c3)
SELECT f.cluster_id, f.n, f.centroid, CAST(stop.it AS INTEGER) AS iterations, s.shift <= 0.1 AS converged
FROM final f JOIN stop ON f.it = stop.it JOIN shifts s ON s.it = stop.it
