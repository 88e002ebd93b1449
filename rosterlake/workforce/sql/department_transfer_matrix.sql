WITH versions AS $employee_versions
SELECT o.department AS from_department, n.department AS to_department, count(*) AS transfers,
       count(DISTINCT n.employee_id) AS employees,
       count(*) / sum(count(*)) OVER (PARTITION BY o.department) AS share_of_exits,
       avg(n.salary::DOUBLE / o.salary::DOUBLE) FILTER (n.salary > 0 AND o.salary > 0) AS avg_salary_ratio
FROM versions o JOIN versions n ON n.employee_id = o.employee_id AND n.updated_at = o.next_at
WHERE o.is_active AND n.is_active AND o.department <> n.department
  AND o.department <> 'unknown' AND n.department <> 'unknown'
GROUP BY o.department, n.department
