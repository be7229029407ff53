WITH
-- include: valid_points
SELECT CAST(row_number() OVER (ORDER BY row_key) - 1 AS INTEGER) AS cluster_id, row_key, features AS centroid
FROM valid_pts ORDER BY row_key LIMIT 4
