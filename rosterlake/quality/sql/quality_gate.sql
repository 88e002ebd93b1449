WITH dim AS $dim_departments,
outcomes(check_no, check_name, failing_rows) AS (
    SELECT 1, 'fct_active__employee_id_not_null', count(*) FROM stored_fact WHERE employee_id IS NULL
    UNION ALL SELECT 2, 'fct_active__employee_id_unique', count(*)
    FROM (SELECT 1 FROM stored_fact GROUP BY employee_id HAVING count(*) > 1)
    UNION ALL SELECT 3, 'fct_active__salary_non_negative', count(*) FROM stored_fact WHERE salary < 0
    UNION ALL SELECT 4, 'fct_active__no_future_hire_dates', count(*)
    FROM stored_fact WHERE hire_date > DATE '2026-01-07'
    UNION ALL SELECT 5, 'fct_active__years_of_service_non_negative', count(*)
    FROM stored_fact WHERE year(hire_date) > year(loaded_at)
    UNION ALL SELECT 6, 'fct_active__department_referential_integrity', count(*)
    FROM stored_fact ANTI JOIN dim USING (department)
    UNION ALL SELECT 7, 'dim_departments__department_unique', count(*)
    FROM (SELECT 1 FROM dim GROUP BY department HAVING count(*) > 1)
    UNION ALL SELECT 8, 'headcount__non_negative', count(*)
    FROM (SELECT 1 FROM stored_fact GROUP BY date_trunc('month', hire_date), department
          HAVING count(DISTINCT employee_id) < 0)
    UNION ALL SELECT 9, 'fct_active__not_empty', (count(*) = 0)::INT FROM stored_fact
    UNION ALL SELECT 10, 'fct_active__freshness', coalesce(max(loaded_at) < TIMESTAMP '2026-01-06', true)::INT
    FROM stored_fact
)
SELECT check_no, check_name, CASE WHEN check_no > 8 THEN 'warn' ELSE 'error' END AS severity, failing_rows,
       failing_rows = 0 AS passed
FROM outcomes
