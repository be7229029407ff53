WITH
-- include: snapshot_status
,
-- include: classified_lines
,
-- include: scored_lines
, counts AS (SELECT site, cluster_id, count(*) AS lines FROM scored GROUP BY site, cluster_id)
SELECT site, cluster_id, lines, lines / sum(lines) OVER (PARTITION BY site) AS share FROM counts
