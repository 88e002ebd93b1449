WITH known AS (
    SELECT month_start, department, is_active
    FROM (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2025-12-01', INTERVAL 1 MONTH))::DATE AS month_start)
    JOIN employee_changes ON updated_at < month_start + INTERVAL 1 MONTH
        AND received_at < month_start + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY month_start, employee_id ORDER BY updated_at DESC, change_id DESC) = 1
), reported AS (
    SELECT month_start, department, count(*) AS headcount FROM known WHERE is_active GROUP BY ALL
)
SELECT month_start, department, coalesce(r.headcount, 0) AS reported_headcount,
       coalesce(f.headcount, 0) AS final_headcount, final_headcount - reported_headcount AS restatement
FROM reported r FULL JOIN $headcount_month_end f USING (month_start, department)
WHERE restatement <> 0
