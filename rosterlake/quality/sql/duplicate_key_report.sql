SELECT column_name, key_value, count(*) AS row_count, count(DISTINCT whole) AS distinct_rows,
       max(loaded_at) AS last_loaded_at, key_value IS NOT NULL AS fails_declared_test
FROM (
    SELECT unnest(['employee_id', 'email']) AS column_name, unnest([employee_id, email]) AS key_value, loaded_at,
           f AS whole
    FROM stored_fact f
)
GROUP BY column_name, key_value
HAVING count(*) > 1
