SELECT row_id, row_key, Property.X1 AS X1, Area.X2 AS X2, Area.X3 AS X3, Area.X4 AS X4, Property.X5 AS X5,
  Property.X6 AS X6, Area.X7 AS X7, Area.X8 AS X8, Property.Y1 AS Y1, Property.Y2 AS Y2
FROM point_rows
