-- The changes that count, each with the time of the employee's next one.
SELECT *, lead(updated_at) OVER (PARTITION BY employee_id ORDER BY updated_at) AS next_at
FROM (
    SELECT * FROM employee_changes
    WHERE updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY employee_id, updated_at ORDER BY change_id DESC) = 1
)
