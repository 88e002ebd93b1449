SELECT line_id, run_date, employee_id, email, hire_date, updated_at, is_active, department, salary,
       source_region, source_file, ingested_at
FROM $valid_records
