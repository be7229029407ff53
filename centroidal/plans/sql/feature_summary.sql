WITH cells AS (
  SELECT unnest(['X1','X2','X3','X4','X5','X6','X7','X8','Y1','Y2']) AS "column",
    unnest([Property.X1, Area.X2, Area.X3, Area.X4, Property.X5, Property.X6, Area.X7, Area.X8, Property.Y1, Property.Y2]) AS x
  FROM point_rows
)
SELECT "column", count(*) AS rows, count(*) FILTER (WHERE x IS NULL) AS nulls,
  count(*) FILTER (WHERE x IS NOT NULL AND NOT isfinite(x)) AS non_finite,
  count(*) FILTER (WHERE isfinite(x)) AS finite,
  min(x) FILTER (WHERE isfinite(x)) AS min, max(x) FILTER (WHERE isfinite(x)) AS max,
  avg(x) FILTER (WHERE isfinite(x)) AS mean, stddev_samp(x) FILTER (WHERE isfinite(x)) AS stddev
FROM cells GROUP BY "column"
