WITH touched AS (
    SELECT DISTINCT employee_id FROM employee_changes
    WHERE updated_at IS NOT NULL AND coalesce(received_at >= (SELECT max(loaded_at) FROM stored_fact), true)
)
SELECT * EXCLUDE (cost_center) FROM stored_fact ANTI JOIN touched USING (employee_id)
UNION ALL
SELECT employee_id, email, hire_date, updated_at, department, salary, TIMESTAMP '2026-01-07'
FROM $current_records JOIN touched USING (employee_id)
WHERE is_active AND salary >= 0
