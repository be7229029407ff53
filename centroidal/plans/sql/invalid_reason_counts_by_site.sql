WITH
-- include: classified_lines
SELECT site, reason, count(*) AS lines, count(DISTINCT file_path) AS files
FROM classified WHERE reason IS NOT NULL GROUP BY site, reason
