WITH targets AS $named_targets, staged AS $stage_employees,
departments AS (
    SELECT department,
           (SELECT count(*) FROM targets t WHERE t.department = d.department) AS target_rows,
           (SELECT count(*) FROM staged s WHERE s.department = d.department) AS employees
    FROM (SELECT department FROM targets UNION SELECT department FROM staged) d
)
SELECT *, employees * greatest(1, target_rows) AS joined_rows,
       CASE WHEN target_rows = 0 THEN 'no_target' WHEN employees = 0 THEN 'unused' WHEN target_rows > 1 THEN 'fan_out'
            WHEN department IN (SELECT department FROM targets WHERE target_avg_salary >= 0 AND target_headcount >= 0)
            THEN 'ok' ELSE 'bad_value' END AS finding
FROM departments
