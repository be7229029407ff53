WITH
-- include: snapshot_status
,
-- include: valid_points
, last_two AS (
  SELECT c.run_id, c.iteration, row_number() OVER (ORDER BY c.stored_at DESC, c.run_id) AS nr
  FROM complete_sets c JOIN latest l USING (run_id, iteration)
  QUALIFY nr <= 2
), sets AS (
  SELECT d.nr, s.cluster_id, s.centroid FROM snap s JOIN last_two d USING (run_id, iteration)
), near AS (
  SELECT p.row_id, s.nr, s.cluster_id,
    list_reduce(list_transform(p.features, lambda x, i: (x - s.centroid[i]) * (x - s.centroid[i])), lambda a, b: a + b) AS d
  FROM valid_pts p, sets s
  QUALIFY row_number() OVER (PARTITION BY p.row_id, s.nr ORDER BY d, s.cluster_id) = 1
), shared AS (
  SELECT a.cluster_id AS cluster_a, b.cluster_id AS cluster_b, count(*) AS points
  FROM near a JOIN near b USING (row_id) WHERE a.nr = 1 AND b.nr = 2 GROUP BY ALL
), sums AS (
  SELECT (SELECT sum(points * (points - 1) / 2) FROM shared) AS s,
    (SELECT sum(n * (n - 1) / 2) FROM (SELECT sum(points) AS n FROM shared GROUP BY cluster_a)) AS p,
    (SELECT sum(n * (n - 1) / 2) FROM (SELECT sum(points) AS n FROM shared GROUP BY cluster_b)) AS q,
    (SELECT sum(points) * (sum(points) - 1) / 2 FROM shared) AS t
)
SELECT cluster_a, cluster_b, points,
  CASE WHEN t = 0 OR (p + q) / 2 = p * q / t THEN 1.0 ELSE (s - p * q / t) / ((p + q) / 2 - p * q / t) END AS agreement
FROM shared, sums
