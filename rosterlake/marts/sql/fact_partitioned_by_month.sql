SELECT date_trunc('month', hire_date)::DATE AS hired_month, count(*) AS row_count,
       count(DISTINCT department) AS departments, sum(salary) AS salary_sum
FROM stored_fact
GROUP BY ALL
