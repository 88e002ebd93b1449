SELECT run_date, employee_id, count(*) AS row_count,
       array_to_string(list_sort(list(DISTINCT r.source_region)), ',') AS regions,
       w.source_region AS winning_region,
       bool_or(r.source_region <> w.source_region AND r.changed_at IS NOT DISTINCT FROM w.updated_at) AS decided_by_tie,
       count(DISTINCT coalesce(nullif(lower(trim(r.department, ' ')), ''), 'unknown')) AS department_count,
       count(DISTINCT lower(trim(r.email, ' '))) AS email_count
FROM $landed_with_times r JOIN $consolidate_last_write_wins w USING (run_date, employee_id)
WHERE NOT r.set_aside
GROUP BY run_date, employee_id, w.source_region
HAVING count(DISTINCT r.source_region) > 1
