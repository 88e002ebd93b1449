SELECT run_date, employee_id, record_id, email, hire_date, changed_at AS updated_at, is_active, department, salary,
       source_region, source_file, ingested_at
FROM $landed_with_times
WHERE NOT set_aside
QUALIFY row_number() OVER (PARTITION BY run_date, employee_id ORDER BY changed_at DESC NULLS FIRST, record_id DESC) = 1
