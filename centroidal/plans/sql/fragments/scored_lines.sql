line_vectors AS (
  SELECT file_path, line_no, landed_at, site, [X2, X3, X4, X7, X8, X1, X5, X6, Y1, Y2] AS features,
    row_number() OVER () AS line_ref
  FROM classified WHERE reason IS NULL
),
line_dists AS (
  SELECT l.*, c.cluster_id,
    list_reduce(list_transform(l.features, lambda x, i: (x - c.centroid[i]) * (x - c.centroid[i])), lambda s, x: s + x) AS sq_dist
  FROM line_vectors l, chosen c
),
scored AS (
  SELECT * FROM line_dists QUALIFY row_number() OVER (PARTITION BY line_ref ORDER BY sq_dist, cluster_id) = 1
)
