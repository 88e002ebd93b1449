SELECT source_region, received_at::DATE::TIMESTAMP AS window_start, count(*) AS deliveries,
       count(*) FILTER (email IS NULL OR updated_at IS NULL OR is_active IS NULL) AS null_values,
       count(*) FILTER (salary < 0) AS negative_salaries,
       count(*) FILTER (hire_date > received_at::DATE) AS future_hires,
       count(*) FILTER (received_at > updated_at + INTERVAL 24 HOUR) AS late_rows,
       null_values = 0 AND negative_salaries = 0 AND future_hires = 0 AS passed
FROM employee_changes
GROUP BY source_region, window_start
