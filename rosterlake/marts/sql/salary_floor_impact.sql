SELECT department, salary_floor,
       count(*) FILTER (salary >= salary_floor) AS kept,
       count(*) FILTER (salary < salary_floor) AS dropped_low,
       count(*) FILTER (salary IS NULL) AS dropped_null,
       coalesce(sum(salary) FILTER (salary >= salary_floor), 0) AS kept_salary
FROM (SELECT *, unnest([0, 25000, 50000, 75000, 100000]) AS salary_floor FROM $current_records WHERE is_active)
GROUP BY department, salary_floor
