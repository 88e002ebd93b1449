-- Tests that the way a model is built keeps from failing, such as the uniqueness of staged ids, are left out.
WITH raw AS (
    SELECT * FROM $consolidate_last_write_wins WHERE run_date = (SELECT max(run_date) FROM landed_employees)
),
staging AS $stage_employees, fact AS $fact_active_full_refresh, dim AS $dim_departments,
failing_rows(model, test_name, column_name, row_key, failing_value) AS (
    SELECT 'raw', 'not_null', 'email', employee_id, NULL::TEXT FROM raw WHERE email IS NULL
    UNION ALL SELECT 'raw', 'not_null', 'updated_at', employee_id, NULL FROM raw WHERE updated_at IS NULL
    UNION ALL SELECT 'staging', 'not_null', 'email', employee_id, NULL FROM staging WHERE email IS NULL
    UNION ALL SELECT 'staging', 'not_null', 'updated_at', employee_id, NULL FROM staging WHERE updated_at IS NULL
    UNION ALL SELECT 'staging', 'not_null', 'is_active', employee_id, NULL FROM staging WHERE is_active IS NULL
    UNION ALL SELECT 'staging', 'non_negative', 'salary', employee_id, salary::TEXT FROM staging WHERE salary < 0
    UNION ALL SELECT 'staging', 'unique', 'employee_sk', NULL, employee_sk
    FROM staging QUALIFY count(*) OVER (PARTITION BY employee_sk) > 1
    UNION ALL SELECT 'fact', 'not_null', 'email', employee_id, NULL FROM fact WHERE email IS NULL
    UNION ALL SELECT 'fact', 'not_null', 'hire_date', employee_id, NULL FROM fact WHERE hire_date IS NULL
    UNION ALL SELECT 'fact', 'no_future_hires', 'hire_date', employee_id, hire_date::TEXT
    FROM fact WHERE hire_date > DATE '2026-01-07'
    UNION ALL SELECT 'fact', 'non_negative', 'years_of_service', employee_id, years_of_service::TEXT
    FROM fact WHERE years_of_service < 0
    UNION ALL SELECT 'fact', 'unique', 'employee_id', NULL, employee_id
    FROM fact QUALIFY count(*) OVER (PARTITION BY employee_id) > 1
    UNION ALL SELECT 'dim', 'unique', 'department_sk', NULL, department_sk
    FROM dim QUALIFY count(*) OVER (PARTITION BY department_sk) > 1
    UNION ALL SELECT 'dim', 'unique', 'department', NULL, department
    FROM dim QUALIFY count(*) OVER (PARTITION BY department) > 1
    UNION ALL SELECT 'headcount', 'not_null', 'hired_month', department, NULL
    FROM $headcount_monthly WHERE hired_month IS NULL
    UNION ALL SELECT 'targets', 'not_null', 'department', NULL, NULL FROM department_targets WHERE department IS NULL
    UNION ALL SELECT 'targets', 'unique', 'department', NULL, department
    FROM department_targets QUALIFY count(department) OVER (PARTITION BY department) > 1
    UNION ALL SELECT 'targets', 'non_negative', 'target_avg_salary', department, target_avg_salary::TEXT
    FROM department_targets WHERE target_avg_salary < 0
    UNION ALL SELECT 'targets', 'non_negative', 'target_headcount', department, target_headcount::TEXT
    FROM department_targets WHERE target_headcount < 0
)
SELECT *, count(*) AS row_count FROM failing_rows GROUP BY ALL
