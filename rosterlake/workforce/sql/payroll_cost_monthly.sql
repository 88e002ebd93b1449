WITH paid AS (
    SELECT employee_id, department, salary,
           unnest(range(greatest(updated_at::DATE, DATE '2024-01-01'), least(next_at::DATE, DATE '2026-01-01'),
                        INTERVAL 1 DAY)) AS day
    FROM $employee_versions
    WHERE is_active AND salary >= 0
)
SELECT date_trunc('month', day)::DATE AS month_start, department, count(*) AS paid_days,
       count(DISTINCT employee_id) AS employees, sum(salary)::DOUBLE / 365 AS payroll_cost,
       count(*) / day(last_day(min(day))) AS average_headcount
FROM paid
GROUP BY month_start, department
