WITH parents AS (SELECT DISTINCT department FROM $stage_employees)
SELECT f.department, count(*) AS orphan_rows, count(DISTINCT employee_id) AS employees,
       f.department IS NOT NULL AS fails_declared_test, max(spelled.department) AS spelling_of
FROM (SELECT * FROM stored_fact ANTI JOIN parents USING (department)) f
LEFT JOIN parents spelled ON spelled.department = lower(trim(f.department, ' '))
GROUP BY f.department
