SELECT date_trunc('month', hire_date)::DATE AS hired_month, department, count(*) AS headcount
FROM $stream_fact_upsert
GROUP BY ALL
