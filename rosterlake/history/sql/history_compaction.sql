WITH marked AS (
    SELECT *, (lag(valid_to) OVER in_time = valid_from
               AND (lag(email) OVER in_time IS NOT DISTINCT FROM email)
               AND (lag(department) OVER in_time IS NOT DISTINCT FROM department)
               AND (lag(salary) OVER in_time IS NOT DISTINCT FROM salary)
               AND (lag(is_active) OVER in_time IS NOT DISTINCT FROM is_active)) IS TRUE AS continues,
           row_number() OVER in_time AS place
    FROM stored_versions
    WINDOW in_time AS (PARTITION BY employee_id ORDER BY valid_from, version_id)
), chained AS (
    SELECT *, count(*) FILTER (NOT continues) OVER (PARTITION BY employee_id ORDER BY place) AS chain FROM marked
)
SELECT first(version_id ORDER BY place) AS version_id, employee_id, email, department, salary, is_active,
       first(valid_from ORDER BY place) AS valid_from, last(valid_to ORDER BY place) AS valid_to,
       count(*) AS versions_merged
FROM chained
GROUP BY employee_id, chain, email, department, salary, is_active
