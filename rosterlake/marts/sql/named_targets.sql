SELECT lower(trim(department, ' ')) AS department, target_avg_salary, target_headcount
FROM department_targets
WHERE department IS NOT NULL
