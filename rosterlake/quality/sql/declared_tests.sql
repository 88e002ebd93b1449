WITH raw AS (
    SELECT * FROM $consolidate_last_write_wins WHERE run_date = (SELECT max(run_date) FROM landed_employees)
),
staging AS $stage_employees, enriched AS $enrich_salary_vs_target, fact AS $fact_active_full_refresh,
dim AS $dim_departments, headcount AS $headcount_monthly,
outcomes(model, test_name, column_name, failing_rows) AS (
    SELECT 'raw', 'not_null', unnest(['employee_id', 'email', 'updated_at']),
           count(*) - unnest([count(employee_id), count(email), count(updated_at)]) FROM raw
    UNION ALL
    SELECT 'staging', 'not_null', unnest(['employee_sk', 'employee_id', 'email', 'updated_at', 'is_active']),
           count(*) - unnest([count(employee_sk), count(employee_id), count(email), count(updated_at),
                              count(is_active)])
    FROM staging
    UNION ALL SELECT 'enriched', 'not_null', 'employee_sk', count(*) - count(employee_sk) FROM enriched
    UNION ALL
    SELECT 'fact', 'not_null', unnest(['employee_sk', 'employee_id', 'email', 'hire_date', 'loaded_at']),
           count(*) - unnest([count(employee_sk), count(employee_id), count(email), count(hire_date), count(loaded_at)])
    FROM fact
    UNION ALL
    SELECT 'dim', 'not_null', unnest(['department_sk', 'department']),
           count(*) - unnest([count(department_sk), count(department)]) FROM dim
    UNION ALL
    SELECT 'headcount', 'not_null', unnest(['hired_month', 'department']),
           count(*) - unnest([count(hired_month), count(department)]) FROM headcount
    UNION ALL SELECT 'targets', 'not_null', 'department', count(*) - count(department) FROM department_targets
    UNION ALL
    SELECT 'history', 'not_null', 'employee_id', count(*) - count(employee_id) FROM staging WHERE updated_at IS NOT NULL
    UNION ALL SELECT 'staging', 'unique', 'employee_sk', count(*)
    FROM (SELECT 1 FROM staging GROUP BY employee_sk HAVING count(employee_sk) > 1)
    UNION ALL SELECT 'staging', 'unique', 'employee_id', count(*)
    FROM (SELECT 1 FROM staging GROUP BY employee_id HAVING count(employee_id) > 1)
    UNION ALL SELECT 'fact', 'unique', 'employee_id', count(*)
    FROM (SELECT 1 FROM fact GROUP BY employee_id HAVING count(employee_id) > 1)
    UNION ALL SELECT 'dim', 'unique', 'department_sk', count(*)
    FROM (SELECT 1 FROM dim GROUP BY department_sk HAVING count(department_sk) > 1)
    UNION ALL SELECT 'dim', 'unique', 'department', count(*)
    FROM (SELECT 1 FROM dim GROUP BY department HAVING count(department) > 1)
    UNION ALL SELECT 'targets', 'unique', 'department', count(*)
    FROM (SELECT 1 FROM department_targets GROUP BY department HAVING count(department) > 1)
    UNION ALL SELECT 'staging', 'non_negative', 'salary', count(*) FROM staging WHERE salary < 0
    UNION ALL SELECT 'fact', 'non_negative', 'salary', count(*) FROM fact WHERE salary < 0
    UNION ALL SELECT 'fact', 'non_negative', 'years_of_service', count(*) FROM fact WHERE years_of_service < 0
    UNION ALL SELECT 'headcount', 'non_negative', 'headcount', count(*) FROM headcount h WHERE h.headcount < 0
    UNION ALL
    SELECT 'targets', 'non_negative', 'target_avg_salary', count(*) FROM department_targets WHERE target_avg_salary < 0
    UNION ALL
    SELECT 'targets', 'non_negative', 'target_headcount', count(*) FROM department_targets WHERE target_headcount < 0
    UNION ALL SELECT 'enriched', 'accepted_values', 'salary_vs_target', count(*)
    FROM enriched WHERE salary_vs_target NOT IN ('above_target', 'below_target', 'no_target')
    UNION ALL SELECT 'fact', 'accepted_values', 'salary_vs_target', count(*)
    FROM fact WHERE salary_vs_target NOT IN ('above_target', 'below_target', 'no_target')
    UNION ALL SELECT 'fact', 'relationships', 'department', count(department) FROM fact ANTI JOIN dim USING (department)
    UNION ALL SELECT 'fact', 'no_future_hires', 'hire_date', count(*) FROM fact WHERE hire_date > DATE '2026-01-07'
)
SELECT *, failing_rows = 0 AS passed FROM outcomes
