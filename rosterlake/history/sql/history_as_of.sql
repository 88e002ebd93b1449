SELECT employee_id, version_id, email, department, salary, is_active, valid_from, valid_to
FROM stored_versions
WHERE valid_from <= TIMESTAMP '2023-07-01' AND coalesce(valid_to > TIMESTAMP '2023-07-01', true)
QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY valid_from DESC, version_id DESC) = 1
