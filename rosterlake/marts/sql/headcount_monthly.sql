SELECT date_trunc('month', hire_date)::DATE AS hired_month, department, count(DISTINCT employee_id) AS headcount,
       loaded_at
FROM $fact_active_full_refresh
GROUP BY ALL
