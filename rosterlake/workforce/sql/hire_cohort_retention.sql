WITH members AS (
    SELECT *, unnest(generate_series(hired_month, DATE '2025-12-01', INTERVAL 1 MONTH))::DATE AS month_start
    FROM (SELECT employee_id, date_trunc('month', hire_date)::DATE AS hired_month FROM $current_records)
    WHERE hired_month >= DATE '2024-01-01'
)
SELECT hired_month, date_diff('month', hired_month, month_start)::INT AS months_since, count(*) AS cohort_size,
       count(*) FILTER (is_active IS NOT FALSE) AS retained, retained / cohort_size AS retention_rate
FROM members LEFT JOIN $month_end_states USING (employee_id, month_start)
GROUP BY hired_month, month_start
