SELECT department, count(employee_id) AS headcount, avg(salary) AS avg_salary, target_avg_salary, target_headcount,
       count(*) FILTER (salary >= target_avg_salary) AS above_target, headcount - target_headcount AS headcount_gap,
       avg_salary / nullif(target_avg_salary, 0) AS salary_ratio
FROM (SELECT * FROM $current_records WHERE is_active AND salary >= 0) FULL JOIN $single_targets USING (department)
GROUP BY department, target_avg_salary, target_headcount
