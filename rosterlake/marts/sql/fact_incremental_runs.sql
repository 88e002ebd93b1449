SELECT employee_sk, employee_id, email, hire_date, updated_at, department, salary, salary_vs_target, target_avg_salary,
       target_headcount, (year(run_date + 1) - year(hire_date))::INT AS years_of_service,
       (run_date + 1)::TIMESTAMP AS loaded_at
FROM $fact_loads
QUALIFY run_date = max(run_date) OVER (PARTITION BY employee_id)
