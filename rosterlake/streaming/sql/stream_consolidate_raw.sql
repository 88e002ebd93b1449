SELECT employee_id, record_id, run_date, email, hire_date, updated_at, is_active, department, salary, source_region
FROM $consolidate_last_write_wins
QUALIFY run_date = max(run_date) OVER (PARTITION BY employee_id)
