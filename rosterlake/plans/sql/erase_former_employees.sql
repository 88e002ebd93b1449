WITH due AS (
    SELECT lower(trim(employee_id, ' ')) FROM $current_records WHERE NOT is_active AND updated_at < '2025-01-07'
), ids(table_name, employee_id) AS (
    SELECT 'employee_changes', employee_id FROM employee_changes
    UNION ALL SELECT 'landed_employees', employee_id FROM landed_employees
    UNION ALL SELECT 'stored_fact', employee_id FROM stored_fact
    UNION ALL SELECT 'stored_versions', employee_id FROM stored_versions
)
SELECT table_name, count(*) FILTER (erased) AS rows_erased, count(*) FILTER (NOT erased) AS rows_left,
       count(DISTINCT id) FILTER (erased) AS employees_erased, count(DISTINCT id) FILTER (NOT erased) AS employees_left
FROM unnest(['employee_changes', 'landed_employees', 'stored_fact', 'stored_versions']) names(table_name)
LEFT JOIN (SELECT table_name, lower(trim(employee_id, ' ')) AS id, coalesce(id IN (FROM due), false) AS erased FROM ids)
    USING (table_name)
GROUP BY table_name
