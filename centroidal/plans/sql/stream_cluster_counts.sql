WITH
-- include: snapshot_status
,
-- include: classified_lines
,
-- include: scored_lines
SELECT site, cluster_id, count(*) AS lines FROM scored GROUP BY site, cluster_id
