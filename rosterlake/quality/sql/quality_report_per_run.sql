SELECT run_id, generated_at, count(check_id) AS total_checks,
       count(check_id) FILTER (failing = 0) AS passed,
       count(check_id) FILTER (failing <> 0 AND severity <> 'warn') AS blocking_failures,
       count(check_id) FILTER (failing <> 0 AND severity = 'warn') AS warnings,
       count(check_id) FILTER (missing) AS missing_results,
       blocking_failures = 0 AS gate_open
FROM $run_outcomes
GROUP BY run_id, generated_at
