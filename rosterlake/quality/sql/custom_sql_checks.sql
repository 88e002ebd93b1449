WITH outcomes(check_no, check_name, severity, failing_rows) AS (
    SELECT 1, 'email_shape', 'error', count(*) FROM stored_fact WHERE len(string_split(email, '@')) <> 2
    UNION ALL SELECT 2, 'loaded_before_update', 'warn', count(*) FROM stored_fact WHERE loaded_at < updated_at
    UNION ALL SELECT 3, 'worst_duplicate', 'error', coalesce(max(copies), 0)
    FROM (SELECT count(*) AS copies FROM stored_fact
          WHERE employee_id IS NOT NULL GROUP BY employee_id HAVING copies > 1)
    UNION ALL SELECT 4, 'zero_salary', 'warn', count(*) FROM stored_fact WHERE salary = 0
    UNION ALL SELECT 5, 'grade_present', 'error', -1
)
SELECT *, failing_rows = 0 AS passed FROM outcomes
