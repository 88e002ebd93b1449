WITH fields AS (
    SELECT employee_id, updated_at AS changed_at,
           unnest(['email', 'hire_date', 'department', 'salary', 'is_active']) AS field_name,
           unnest([email, hire_date::VARCHAR, department, salary::VARCHAR, is_active::VARCHAR]) AS new_value
    FROM $employee_versions
)
SELECT employee_id, changed_at, field_name, lag(new_value) OVER in_time AS old_value, new_value
FROM fields
WINDOW in_time AS (PARTITION BY employee_id, field_name ORDER BY changed_at)
QUALIFY row_number() OVER in_time > 1 AND old_value IS DISTINCT FROM new_value
