-- Each employee's version at the end of every month of 2024 and 2025.
SELECT month_start, v.*
FROM (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2025-12-01', INTERVAL 1 MONTH))::DATE AS month_start)
JOIN $employee_versions v
    ON updated_at < month_start + INTERVAL 1 MONTH AND coalesce(next_at, 'infinity') >= month_start + INTERVAL 1 MONTH
