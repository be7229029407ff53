WITH
-- include: valid_points
SELECT CAST(row_number() OVER (ORDER BY row_id) - 1 AS INTEGER) AS cluster_id, row_id, features AS centroid
FROM valid_pts ORDER BY row_id LIMIT 4
