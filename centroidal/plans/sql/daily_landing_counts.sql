WITH
-- include: classified_lines
SELECT CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS day, site,
  count(DISTINCT (file_path, landed_at)) AS deliveries, count(*) AS lines,
  count(*) FILTER (WHERE reason IS NULL) AS valid_lines
FROM classified GROUP BY ALL
