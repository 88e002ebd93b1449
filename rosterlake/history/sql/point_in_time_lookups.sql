SELECT request_id, r.employee_id, as_of_time, change_id IS NOT NULL AS found, change_id, updated_at, department, salary,
       is_active
FROM record_requests r
LEFT JOIN $employee_versions v
    ON r.employee_id = v.employee_id AND updated_at <= as_of_time AND as_of_time < coalesce(next_at, 'infinity')
