WITH runs AS (SELECT DISTINCT run_date FROM landed_employees), sources AS $staged_runs
SELECT employee_id, opened_run,
       md5(concat_ws('-', employee_id, updated_at::VARCHAR, opened_run, (opened_run + 1)::TIMESTAMP::VARCHAR)) AS scd_id,
       email, department, salary, is_active, updated_at, valid_from, valid_to
FROM $snapshot_runs
