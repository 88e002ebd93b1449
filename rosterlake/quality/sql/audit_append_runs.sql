SELECT * FROM check_runs
UNION ALL
SELECT run_id, generated_at, total_checks, passed, blocking_failures, warnings FROM $quality_report_per_run
