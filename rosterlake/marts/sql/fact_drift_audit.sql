WITH compared AS (
    SELECT employee_id, count(s.employee_id) AS stored_rows, max(s.updated_at) AS stored_updated_at,
           max(c.updated_at) AS current_updated_at, bool_or((c.is_active AND c.salary >= 0) IS TRUE) AS qualifies,
           bool_or(s.email IS DISTINCT FROM c.email OR s.hire_date IS DISTINCT FROM c.hire_date
                   OR s.updated_at IS DISTINCT FROM c.updated_at OR s.department IS DISTINCT FROM c.department
                   OR s.salary IS DISTINCT FROM c.salary) AS differs
    FROM stored_fact s FULL JOIN $current_records c USING (employee_id)
    WHERE employee_id IS NOT NULL
    GROUP BY ALL
)
SELECT employee_id,
       CASE WHEN qualifies AND stored_rows = 0 THEN 'missing' WHEN current_updated_at IS NULL THEN 'vanished'
            WHEN stored_rows > 0 AND NOT qualifies THEN 'should_be_gone' WHEN stored_rows > 1 THEN 'duplicated'
            WHEN stored_rows = 1 AND differs THEN 'outdated' END AS finding,
       stored_rows, stored_updated_at, current_updated_at
FROM compared
WHERE finding IS NOT NULL
