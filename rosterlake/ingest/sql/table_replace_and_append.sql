WITH loads AS (SELECT DISTINCT run_date, unnest(['replace', 'append']) AS load_mode FROM landed_employees)
SELECT loads.run_date, load_mode,
       loads.run_date > (SELECT min(run_date) FROM loads) AS existed_before,
       count(*) FILTER (held.run_date = loads.run_date) AS rows_written,
       count(*) AS rows_after,
       count(DISTINCT employee_id) AS employees_after
FROM loads JOIN landed_employees held ON held.run_date <= loads.run_date
WHERE load_mode = 'append' OR held.run_date = loads.run_date
GROUP BY loads.run_date, load_mode
