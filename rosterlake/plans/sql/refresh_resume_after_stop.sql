WITH sources AS $accepted_raw_tables, runs AS (SELECT DISTINCT run_date FROM sources),
loads AS $chain_fact_loads, history AS $snapshot_runs,
days AS (
    SELECT run_date AS day, (SELECT max(run_date) FROM runs WHERE run_date <= f.run_date) AS last_accepted
    FROM (SELECT DISTINCT run_date FROM extract_files) f
)
SELECT day AS run_date, CASE WHEN day = last_accepted THEN 'accepted' ELSE 'refused' END AS status,
       (SELECT count(*) FROM sources s WHERE s.run_date = last_accepted) AS raw_rows,
       (SELECT count(DISTINCT employee_id) FROM loads l WHERE l.run_date <= day) AS fact_employees,
       (SELECT count(*) FROM history WHERE opened_run <= day) AS history_rows,
       (SELECT count(DISTINCT employee_id) FROM history WHERE opened_run <= day AND coalesce(missed_run > day, true))
           AS open_versions,
       (SELECT count(*) FROM runs r WHERE r.run_date <= day) AS audit_rows
FROM days
