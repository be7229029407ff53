WITH n AS (
  SELECT run_id, CAST(k AS INTEGER) AS k, CAST(coalesce(max_iter, 100) AS INTEGER) AS max_iter,
    CAST(coalesce(tol, 0.1) AS DOUBLE) AS tol,
    coalesce(lower(trim(stop_rule)), 'nested') AS stop_rule,
    coalesce(lower(trim(seed_order)), 'row_key') AS seed_order
  FROM fit_runs
), r AS (
  SELECT *, CASE WHEN k IS NULL THEN 'k_missing' WHEN k < 1 THEN 'k_below_1'
    WHEN max_iter < 1 THEN 'max_iter_below_1' WHEN tol < 0 THEN 'tol_negative'
    WHEN stop_rule NOT IN ('nested', 'l2') THEN 'bad_stop_rule'
    WHEN seed_order NOT IN ('row_key', 'row_id') THEN 'bad_seed_order' END AS reason
  FROM n
)
SELECT run_id, k, max_iter, tol, stop_rule, seed_order, reason IS NULL AS valid, reason FROM r
