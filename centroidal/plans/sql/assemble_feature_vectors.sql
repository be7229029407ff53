WITH
-- include: valid_points
SELECT row_id, row_key, features,
  list_bool_and(list_transform(features, lambda x: coalesce(isfinite(x), false))) AS valid
FROM pts
