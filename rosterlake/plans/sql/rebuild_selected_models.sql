WITH old_fact AS (SELECT * EXCLUDE (loaded_at) FROM $fact_incremental_runs),
new_fact AS (SELECT * EXCLUDE (loaded_at) FROM $fact_active_full_refresh),
old_months AS (
    SELECT date_trunc('month', hire_date)::DATE, department, count(DISTINCT employee_id) FROM old_fact GROUP BY ALL
), new_months AS (SELECT * EXCLUDE (loaded_at) FROM $headcount_monthly)
SELECT 'fct_employees_active' AS table_name, true AS rebuilt,
       (SELECT count(*) FROM old_fact) AS rows_before, (SELECT count(*) FROM new_fact) AS rows_after,
       (SELECT count(*) FROM (FROM old_fact EXCEPT ALL FROM new_fact)) AS rows_dropped,
       (SELECT count(*) FROM (FROM new_fact EXCEPT ALL FROM old_fact)) AS rows_added
UNION ALL
SELECT 'fct_employee_headcount_monthly', true, (SELECT count(*) FROM old_months), (SELECT count(*) FROM new_months),
       (SELECT count(*) FROM (FROM old_months EXCEPT ALL FROM new_months)),
       (SELECT count(*) FROM (FROM new_months EXCEPT ALL FROM old_months))
UNION ALL SELECT 'dim_departments', false, count(*), count(*), 0, 0 FROM $dim_departments
UNION ALL SELECT 'snp_employees', false, count(*), count(*), 0, 0 FROM $snapshot_employee_history
