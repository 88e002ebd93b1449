-- Every run with every check of the suite, and that check's count in the run.
SELECT runs.*, q.check_id, check_name, description, severity, result_id IS NULL AS missing,
       CASE WHEN result_id IS NULL THEN -1 ELSE coalesce(failing_rows, 0) END AS failing
FROM (SELECT run_id, max(finished_at) AS generated_at FROM check_results GROUP BY run_id) runs
LEFT JOIN quality_checks q ON true
LEFT JOIN $counted_results r ON r.run_id = runs.run_id AND r.check_id = q.check_id
