SELECT run_id, total_checks - missing_results AS reported, missing_results = 0 AS complete, passed, blocking_failures,
       warnings
FROM $quality_report_per_run
