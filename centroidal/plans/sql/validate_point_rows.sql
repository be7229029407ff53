WITH cells AS (
  SELECT row_id, row_key, Area, Property,
    [Property.X1, Area.X2, Area.X3, Area.X4, Property.X5, Property.X6, Area.X7, Area.X8, Property.Y1, Property.Y2] AS v
  FROM point_rows
), judged AS (
  SELECT row_id, row_key,
    CASE WHEN Area IS NULL THEN 'missing_area'
         WHEN Property IS NULL THEN 'missing_property'
         WHEN list_bool_or(list_transform(v, lambda x: x IS NULL)) THEN 'null_cell'
         WHEN NOT list_bool_and(list_transform(v, lambda x: isfinite(x))) THEN 'not_finite' END AS reason,
    list_sort(list_filter(['X1','X2','X3','X4','X5','X6','X7','X8','Y1','Y2'],
      lambda name, i: NOT coalesce(isfinite(v[i]), false))) AS bad_columns
  FROM cells
)
SELECT * FROM judged WHERE reason IS NOT NULL
