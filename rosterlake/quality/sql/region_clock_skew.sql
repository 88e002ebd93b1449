SELECT source_region, month_start, count(*) AS changes, count(*) FILTER (lag < 0) AS future_changes,
       count(*) FILTER (lag > 86400) AS late_changes, median(lag) AS median_lag_seconds,
       future_changes > changes / 2 AS clock_ahead
FROM (
    SELECT DISTINCT change_id, source_region, date_trunc('month', received_at)::DATE AS month_start,
           (epoch_us(received_at) - epoch_us(updated_at)) / 1e6 AS lag
    FROM employee_changes
    WHERE updated_at IS NOT NULL
)
GROUP BY source_region, month_start
