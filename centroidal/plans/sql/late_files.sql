WITH firsts AS (
  SELECT file_path, min(site) AS site, min(landed_at) AS first_landed_at FROM energy_lines GROUP BY file_path
), dated AS (
  SELECT *, CAST(regexp_extract(file_path, 'dt=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS file_date FROM firsts
)
SELECT file_path, site, file_date, first_landed_at,
  CAST(date_diff('day', file_date, CAST(first_landed_at AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS days_late
FROM dated WHERE date_diff('day', file_date, CAST(first_landed_at AT TIME ZONE 'UTC' AS DATE)) >= 2
