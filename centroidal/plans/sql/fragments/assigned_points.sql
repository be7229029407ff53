pts AS (
  SELECT row_id, row_key,
    [Area.X2, Area.X3, Area.X4, Area.X7, Area.X8, Property.X1, Property.X5, Property.X6, Property.Y1, Property.Y2] AS features
  FROM point_rows
),
valid_pts AS (
  SELECT * FROM pts WHERE list_bool_and(list_transform(features, lambda x: coalesce(isfinite(x), false)))
),
dists AS (
  SELECT p.row_id, p.features, c.cluster_id,
    list_reduce(list_transform(p.features, lambda x, i: (x - c.centroid[i]) * (x - c.centroid[i])), lambda s, x: s + x) AS sq_dist
  FROM valid_pts p, chosen c
),
assigned AS (
  SELECT row_id, features, cluster_id, sq_dist FROM dists
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY sq_dist, cluster_id) = 1
)
