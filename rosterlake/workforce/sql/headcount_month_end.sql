SELECT month_start, department, count(*) AS headcount, coalesce(sum(salary), 0) AS salary_sum
FROM $month_end_states
WHERE is_active
GROUP BY month_start, department
