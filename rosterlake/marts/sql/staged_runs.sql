SELECT run_date, employee_sk, employee_id, address AS email, hired_on AS hire_date, changed_at AS updated_at,
       flag AS is_active, unit AS department, amount AS salary
FROM $landed_with_values
WHERE record_id IN (SELECT record_id FROM $consolidate_last_write_wins)
