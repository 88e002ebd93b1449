SELECT department, max(target_avg_salary) AS target_avg_salary, max(target_headcount) AS target_headcount
FROM $named_targets
GROUP BY department
