SELECT *, CASE WHEN target_avg_salary IS NULL THEN 'no_target' WHEN salary >= target_avg_salary THEN 'above_target'
               ELSE 'below_target' END AS salary_vs_target
FROM $staged_runs LEFT JOIN $named_targets USING (department)
