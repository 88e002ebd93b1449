WITH ordered AS (
    SELECT *, row_number() OVER in_time AS place, lead(finished_at) OVER in_time AS next_at
    FROM $counted_results
    WINDOW in_time AS (PARTITION BY check_id ORDER BY finished_at, result_id)
), failed AS (
    SELECT *, place - row_number() OVER (PARTITION BY check_id ORDER BY place) AS streak
    FROM ordered
    WHERE failing_rows <> 0
)
SELECT check_id, first(run_id ORDER BY place) AS first_run_id, check_name, min(finished_at) AS started_at,
       count(*) AS failed_runs, max(failing_rows) AS peak_failing_rows, last(next_at ORDER BY place) AS recovered_at
FROM failed LEFT JOIN quality_checks USING (check_id)
GROUP BY check_id, check_name, streak
HAVING count(*) >= 2
