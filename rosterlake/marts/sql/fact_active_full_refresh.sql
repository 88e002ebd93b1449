SELECT employee_sk, employee_id, email, hire_date, updated_at, department, salary, salary_vs_target, target_avg_salary,
       target_headcount, (2026 - year(hire_date))::INT AS years_of_service, TIMESTAMP '2026-01-07' AS loaded_at
FROM $enrich_salary_vs_target
WHERE is_active AND salary >= 0
