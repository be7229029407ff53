WITH
-- include: classified_lines
SELECT site, reason, count(*) AS lines FROM classified WHERE reason IS NOT NULL GROUP BY site, reason
