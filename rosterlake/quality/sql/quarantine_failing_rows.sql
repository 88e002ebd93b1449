SELECT employee_id, change_id, hire_date, salary,
       concat_ws(',',
           CASE WHEN email IS NULL THEN 'email_not_null' END,
           CASE WHEN hire_date IS NULL THEN 'hire_date_not_null' END,
           CASE WHEN is_active IS NULL THEN 'is_active_not_null' END,
           CASE WHEN hire_date > DATE '2026-01-07' THEN 'no_future_hires' END,
           CASE WHEN salary < 0 THEN 'salary_non_negative' END) AS failed_tests
FROM $current_records
WHERE failed_tests <> ''
