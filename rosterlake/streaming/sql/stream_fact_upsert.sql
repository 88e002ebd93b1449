SELECT employee_id, change_id, email, hire_date, updated_at, department, salary,
       (2026 - year(hire_date))::INT AS years_of_service
FROM $current_records
WHERE is_active AND salary >= 0
