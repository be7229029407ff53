WITH
-- include: snapshot_status
,
-- include: classified_lines
, latest_delivery AS (
  SELECT file_path, max(landed_at) AS landed_at FROM energy_lines GROUP BY file_path
), designs AS (
  SELECT DISTINCT file_path, line_no, site, landed_at, value, X1, X2, X3, X4, X5, X6, X7, X8, Y1, Y2
  FROM classified JOIN latest_delivery USING (file_path, landed_at)
  WHERE reason IS NULL AND coalesce(site = (
    SELECT any_value(f.site) FROM fit_runs f JOIN default_run USING (run_id)), true)
), distances AS (
  SELECT d.file_path, d.line_no, CAST(date_trunc('month', d.landed_at) AS DATE) AS month, c.cluster_id,
    list_sum(list_transform([X2, X3, X4, X7, X8, X1, X5, X6, Y1, Y2],
      lambda x, i: (x - c.centroid[i]) * (x - c.centroid[i]))) AS sq_dist,
    row_number() OVER (PARTITION BY d.file_path, d.line_no, d.value ORDER BY sq_dist, c.cluster_id) AS place
  FROM designs d, chosen c
), near AS (SELECT * FROM distances WHERE place = 1),
months AS (SELECT month, count(*) AS designs, avg(sq_dist) AS mean_sq_dist FROM near GROUP BY month),
gaps AS (
  SELECT m.month, abs(
    (SELECT count(*) FROM near n WHERE n.month = m.month AND n.cluster_id = c.cluster_id) / m.designs
    - c.n / (SELECT sum(n) FROM chosen)) AS gap
  FROM months m, chosen c
)
SELECT month, designs, mean_sq_dist, (SELECT sum(gap) / 2 FROM gaps g WHERE g.month = m.month) AS drift FROM months m
