WITH current AS $current_records,
decided AS (
    SELECT v.*, c.updated_at AS changed_at,
           CASE WHEN valid_to IS NOT NULL THEN 'kept' WHEN c.employee_id IS NULL THEN 'closed_deleted'
                WHEN c.updated_at > v.updated_at THEN 'closed_changed' ELSE 'kept' END AS merge_action
    FROM stored_versions v LEFT JOIN current c USING (employee_id)
), carried AS (
    SELECT employee_id, version_id, email, department, salary, is_active, updated_at, valid_from,
           CASE WHEN merge_action = 'kept' THEN valid_to
                ELSE greatest(valid_from, coalesce(changed_at, TIMESTAMP '2026-01-07')) END AS valid_to,
           merge_action
    FROM decided
)
SELECT * FROM carried
UNION ALL
SELECT employee_id, NULL, email, department, salary, is_active, updated_at,
       greatest(updated_at, (SELECT max(valid_to) FROM carried v WHERE v.employee_id = c.employee_id)), NULL, 'opened'
FROM current c
WHERE employee_id NOT IN (SELECT employee_id FROM carried WHERE valid_to IS NULL)
