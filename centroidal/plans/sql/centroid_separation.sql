WITH
-- include: snapshot_status
SELECT a.cluster_id AS id_a, b.cluster_id AS id_b,
  list_reduce(list_transform(a.centroid, lambda x, i: (x - b.centroid[i]) * (x - b.centroid[i])), lambda s, x: s + x) AS sq_dist
FROM chosen a JOIN chosen b ON a.cluster_id < b.cluster_id
