SELECT grouping(source_region, department, years_of_service)::INT AS total_level, source_region, department,
       years_of_service, count(*) AS headcount, sum(salary) AS salary_sum
FROM (SELECT *, (2026 - year(hire_date))::INT AS years_of_service FROM $current_records WHERE is_active AND salary >= 0)
GROUP BY CUBE (source_region, department, years_of_service)
HAVING count(*) > 0
