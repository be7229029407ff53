SELECT DISTINCT e.file_path, e.line_no, e.site, e.landed_at, e.value
FROM energy_lines e
JOIN (SELECT file_path, max(landed_at) AS landed_at FROM energy_lines GROUP BY file_path) l
  USING (file_path, landed_at)
