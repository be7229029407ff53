WITH
-- include: snapshot_status
,
-- include: classified_lines
,
-- include: scored_lines
SELECT file_path, line_no, landed_at, cluster_id, sq_dist FROM scored
