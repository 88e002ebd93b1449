WITH keys AS (
    SELECT employee_id, employee_sk, count(*) AS row_count, min(run_date) AS first_run, max(run_date) AS last_run,
           max(address) AS address
    FROM $landed_with_values
    GROUP BY employee_id, employee_sk
)
SELECT * EXCLUDE (address), count(address) OVER (PARTITION BY employee_id, address) > 1 AS spelling_only
FROM keys
QUALIFY count(*) OVER (PARTITION BY employee_id) > 1
