WITH
-- include: snapshot_status
, cells AS (
  SELECT row_id, row_key, list_transform(
    [Area.X2, Area.X3, Area.X4, Area.X7, Area.X8, Property.X1, Property.X5, Property.X6, Property.Y1, Property.Y2],
    lambda x: CASE WHEN isfinite(x) THEN x END) AS v
  FROM point_rows
), near AS (
  SELECT p.row_id, p.row_key, p.v, c.cluster_id, c.centroid,
    list_sum(list_transform(p.v, lambda x, i: coalesce((x - c.centroid[i]) * (x - c.centroid[i]), 0))) AS d
  FROM cells p, chosen c
  WHERE list_count(p.v) > 0
  QUALIFY row_number() OVER (PARTITION BY p.row_id ORDER BY d, c.cluster_id) = 1
), whole AS (
  SELECT *, list_transform(v, lambda x, i: coalesce(x, centroid[i])) AS w FROM near
)
SELECT row_id, row_key, cluster_id, w[6] AS X1, w[1] AS X2, w[2] AS X3, w[3] AS X4, w[7] AS X5, w[8] AS X6,
  w[4] AS X7, w[5] AS X8, w[9] AS Y1, w[10] AS Y2,
  list_filter(['X1', 'X2', 'X3', 'X4', 'X5', 'X6', 'X7', 'X8', 'Y1', 'Y2'],
    lambda c, i: v[[6, 1, 2, 3, 7, 8, 4, 5, 9, 10][i]] IS NULL) AS filled
FROM whole
