WITH
-- include: classified_lines
, latest AS (SELECT file_path, max(landed_at) AS landed_at FROM energy_lines GROUP BY file_path)
SELECT DISTINCT c.file_path, c.line_no, c.site, c.landed_at, X1, X2, X3, X4, X5, X6, X7, X8, Y1, Y2
FROM classified c JOIN latest USING (file_path, landed_at) WHERE c.reason IS NULL
