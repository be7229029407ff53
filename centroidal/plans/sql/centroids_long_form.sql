WITH
-- include: snapshot_status
SELECT cluster_id, CAST(d.i - 1 AS INTEGER) AS dim,
  ['X2','X3','X4','X7','X8','X1','X5','X6','Y1','Y2'][d.i] AS "column", centroid[d.i] AS value
FROM chosen, (SELECT unnest(range(1, 11)) AS i) d
