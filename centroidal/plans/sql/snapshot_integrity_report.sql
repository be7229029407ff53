WITH
-- include: snapshot_status
SELECT run_id, iteration, rows, repeated_rows, missing_ids, extra_ids, bad_width, bad_values
FROM complete_sets WHERE NOT complete
