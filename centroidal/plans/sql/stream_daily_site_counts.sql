WITH
-- include: classified_lines
SELECT CAST(regexp_extract(file_path, 'dt=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS day, site,
  count(*) AS valid_lines
FROM classified WHERE reason IS NULL GROUP BY ALL
