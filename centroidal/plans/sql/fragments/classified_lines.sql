fields AS (
  SELECT *, string_split(value, chr(9)) AS parts,
         list_transform(string_split(value, chr(9))[1:10], lambda x: trim(x, ' ')) AS f
  FROM energy_lines
),
classified AS (
  SELECT *,
    CASE
      WHEN regexp_full_match(value, '[ \t]*') THEN 'blank'
      WHEN len(parts) < 10 THEN 'too_few_fields'
      WHEN NOT list_bool_and(list_transform(f, lambda x: regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) THEN 'bad_number'
      WHEN NOT list_bool_and(list_transform(f, lambda x: coalesce(isfinite(TRY_CAST(x AS DOUBLE)), false))) THEN 'not_finite'
    END AS reason,
    TRY_CAST(f[1] AS DOUBLE) AS X1, TRY_CAST(f[2] AS DOUBLE) AS X2, TRY_CAST(f[3] AS DOUBLE) AS X3,
    TRY_CAST(f[4] AS DOUBLE) AS X4, TRY_CAST(f[5] AS DOUBLE) AS X5, TRY_CAST(f[6] AS DOUBLE) AS X6,
    TRY_CAST(f[7] AS DOUBLE) AS X7, TRY_CAST(f[8] AS DOUBLE) AS X8, TRY_CAST(f[9] AS DOUBLE) AS Y1,
    TRY_CAST(f[10] AS DOUBLE) AS Y2
  FROM fields
),
numbered AS (
  SELECT *, row_number() OVER (ORDER BY file_path, line_no, landed_at) AS row_id,
         'row' || row_number() OVER (ORDER BY file_path, line_no, landed_at) AS row_key
  FROM classified
)
