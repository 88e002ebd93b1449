SELECT * FROM $employee_versions WHERE next_at IS NULL
