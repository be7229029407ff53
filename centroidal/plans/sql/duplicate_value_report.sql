WITH
-- include: classified_lines
SELECT list_transform([X1, X2, X3, X4, X5, X6, X7, X8, Y1, Y2], lambda x: CASE WHEN x = 0 THEN 0.0 ELSE x END) AS "values",
  count(*) AS rows, count(DISTINCT file_path) AS files, count(DISTINCT site) AS sites
FROM classified WHERE reason IS NULL GROUP BY 1 HAVING count(*) >= 2
