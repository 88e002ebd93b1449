SELECT DISTINCT change_id, employee_id, updated_at, department, salary, target_avg_salary,
       CASE WHEN target_avg_salary IS NULL THEN 'no_target' WHEN salary >= target_avg_salary THEN 'above_target'
            ELSE 'below_target' END AS salary_vs_target
FROM employee_changes LEFT JOIN $single_targets USING (department)
