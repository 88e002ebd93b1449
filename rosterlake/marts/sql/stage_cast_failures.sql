WITH landed AS $landed_with_values,
failed AS (
    SELECT *, 'hire_date' AS column_name, hire_date AS raw_value FROM landed WHERE hired_on IS NULL
    UNION ALL SELECT *, 'updated_at', updated_at FROM landed WHERE changed_at IS NULL
    UNION ALL SELECT *, 'is_active', is_active FROM landed WHERE flag IS NULL
    UNION ALL SELECT *, 'salary', salary FROM landed WHERE amount IS NULL
)
SELECT record_id, column_name, raw_value, run_date, source_file, employee_id FROM failed WHERE raw_value IS NOT NULL
