WITH staged AS $stage_employees,
published(table_name, key, amount) AS (
    SELECT 'stg_employees', employee_id, salary FROM staged
    UNION ALL SELECT 'dim_departments', department, target_avg_salary FROM $dim_departments
    UNION ALL SELECT 'fct_employees_active', employee_id, salary FROM $fact_active_full_refresh
    UNION ALL SELECT 'fct_employee_headcount_monthly', department, headcount FROM $headcount_monthly
    UNION ALL SELECT 'snp_employees', employee_id, salary FROM staged WHERE updated_at IS NOT NULL
    UNION ALL SELECT 'snp_employees', NULL, NULL
)
SELECT table_name, count(key) AS row_count, count(DISTINCT key) AS distinct_keys,
       coalesce(sum(amount), 0) AS control_total
FROM published
GROUP BY table_name
