-- The rows that each accepted run of the daily chain writes into the fact.
WITH raw AS $accepted_raw_tables,
candidates AS (
    SELECT run_date, employee_id, updated_at,
           coalesce(nullif(lower(trim(department, ' ')), ''), 'unknown') AS department,
           CASE WHEN regexp_full_match(hire_date, ' *\d{4}-\d\d?-\d\d? *')
                THEN try_strptime(trim(hire_date, ' '), '%Y-%m-%d')::DATE END AS hire_date
    FROM raw
    WHERE lower(trim(is_active, ' ')) IN ('true', 't', 'yes', 'y', '1')
      AND regexp_full_match(salary, ' *[+-]?\d+(\.\d+)? *') AND try_cast(trim(salary, ' ') AS DECIMAL(28, 6)) >= 0
)
SELECT *, (SELECT max(run_date) FROM raw) AS last_run
FROM candidates c
WHERE run_date = (SELECT min(run_date) FROM raw)
   OR updated_at > (SELECT coalesce(max(updated_at), TIMESTAMP '1900-01-01')
                    FROM candidates WHERE run_date < c.run_date)
