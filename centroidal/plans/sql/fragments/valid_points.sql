pts AS (
  SELECT row_id, row_key,
    [Area.X2, Area.X3, Area.X4, Area.X7, Area.X8, Property.X1, Property.X5, Property.X6, Property.Y1, Property.Y2] AS features
  FROM point_rows
),
valid_pts AS (
  SELECT * FROM pts WHERE list_bool_and(list_transform(features, lambda x: coalesce(isfinite(x), false)))
)
