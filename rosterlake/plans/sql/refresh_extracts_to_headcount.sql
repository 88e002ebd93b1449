SELECT date_trunc('month', hire_date)::DATE AS hired_month, department, count(*) AS headcount,
       (last_run + 1)::TIMESTAMP AS loaded_at
FROM (SELECT * FROM $chain_fact_loads QUALIFY run_date = max(run_date) OVER (PARTITION BY employee_id))
GROUP BY ALL
