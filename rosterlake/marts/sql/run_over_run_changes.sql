WITH staged AS $staged_runs,
runs AS (
    SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS previous_run
    FROM (SELECT DISTINCT run_date FROM landed_employees)
),
n AS (SELECT staged.* FROM staged JOIN runs USING (run_date) WHERE previous_run IS NOT NULL),
o AS (SELECT staged.* REPLACE (runs.run_date AS run_date) FROM staged JOIN runs ON staged.run_date = previous_run)
SELECT run_date, employee_id,
       CASE WHEN o.employee_sk IS NULL THEN 'inserted' WHEN n.employee_sk IS NULL THEN 'deleted'
            WHEN n.updated_at > o.updated_at THEN 'updated' WHEN n.updated_at < o.updated_at THEN 'reverted'
            ELSE 'silent' END AS change_kind,
       CASE WHEN change_kind IN ('inserted', 'deleted') THEN '' ELSE concat_ws(',',
           CASE WHEN n.email IS DISTINCT FROM o.email THEN 'email' END,
           CASE WHEN n.hire_date IS DISTINCT FROM o.hire_date THEN 'hire_date' END,
           CASE WHEN n.updated_at IS DISTINCT FROM o.updated_at THEN 'updated_at' END,
           CASE WHEN n.is_active IS DISTINCT FROM o.is_active THEN 'is_active' END,
           CASE WHEN n.department IS DISTINCT FROM o.department THEN 'department' END,
           CASE WHEN n.salary IS DISTINCT FROM o.salary THEN 'salary' END) END AS changed_columns
FROM n FULL JOIN o USING (run_date, employee_id)
WHERE change_kind <> 'silent' OR changed_columns <> ''
