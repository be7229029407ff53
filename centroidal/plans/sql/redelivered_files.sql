WITH files AS (
  SELECT file_path, min(site) AS site, count(DISTINCT landed_at) AS deliveries,
    min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
  FROM energy_lines GROUP BY file_path HAVING count(DISTINCT landed_at) >= 2
), pairs AS (
  SELECT file_path, line_no, value, count(DISTINCT landed_at) AS n_in FROM energy_lines GROUP BY ALL
)
SELECT f.file_path, f.site, f.deliveries, f.first_landed_at, f.last_landed_at,
  min(p.n_in) = f.deliveries AS same_lines
FROM files f JOIN pairs p USING (file_path)
GROUP BY f.file_path, f.site, f.deliveries, f.first_landed_at, f.last_landed_at
