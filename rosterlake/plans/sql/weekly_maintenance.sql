WITH inventory(item_name, row_count) AS (
    SELECT 'landed_employees', count(*) FROM landed_employees
    UNION ALL SELECT 'employee_changes', count(*) FROM employee_changes
    UNION ALL SELECT 'stored_fact', count(*) FROM stored_fact
    UNION ALL SELECT 'stored_versions', count(*) FROM stored_versions
    UNION ALL SELECT 'check_runs', count(*) FROM check_runs
)
SELECT 'table' AS item_kind, item_name, row_count, false AS removed FROM inventory
UNION ALL
SELECT 'extract', strftime(run_date, '%Y-%m-%d') || '/' || source_file, count(*),
       max(ingested_at) < TIMESTAMP '2026-01-07' - INTERVAL 7 DAY
FROM landed_employees
GROUP BY run_date, source_file
