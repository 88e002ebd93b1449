SELECT employee_id, row_number() OVER (PARTITION BY employee_id ORDER BY updated_at) AS version_no, change_id, email,
       department, salary, is_active, updated_at AS valid_from, next_at AS valid_to, next_at IS NULL AS is_current
FROM $employee_versions
