WITH
-- include: classified_lines
SELECT file_path, landed_at, min(site) AS site, count(*) AS lines,
  count(*) FILTER (WHERE reason IS NULL) AS valid_lines,
  count(*) FILTER (WHERE reason IS NOT NULL) AS invalid_lines,
  min(line_no) FILTER (WHERE reason IS NOT NULL) AS first_invalid_line_no
FROM classified GROUP BY file_path, landed_at
