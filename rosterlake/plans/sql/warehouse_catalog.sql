WITH raw AS (
    SELECT coalesce(nullif(lower(trim(department, ' ')), ''), 'unknown') AS department
    FROM $accepted_raw_tables QUALIFY run_date = max(run_date) OVER ()
), fact AS (SELECT * FROM $chain_fact_loads QUALIFY run_date = max(run_date) OVER (PARTITION BY employee_id)),
targets AS $named_targets, sizes AS $refresh_resume_after_stop
FROM (VALUES
    ('raw_hr.employees', 'table', (SELECT count(*) FROM raw), 3::BIGINT, ''),
    ('seed.department_targets', 'table', (SELECT count(*) FROM department_targets), 4, ''),
    ('staging.stg_employees', 'view', (SELECT count(*) FROM raw), 8, 'raw_hr.employees'),
    ('marts.dim_departments', 'table',
     (SELECT count(*) FROM (SELECT DISTINCT department FROM raw) LEFT JOIN targets USING (department)), 4,
     'seed.department_targets,staging.stg_employees'),
    ('marts.fct_employees_active', 'table', (SELECT count(*) FROM fact LEFT JOIN targets USING (department)), 11,
     'seed.department_targets,staging.stg_employees'),
    ('marts.fct_employee_headcount_monthly', 'table', (SELECT count(*) FROM $refresh_extracts_to_headcount), 3,
     'marts.fct_employees_active'),
    ('snapshots.snp_employees', 'table', (SELECT max(history_rows) FROM sizes), 1, 'staging.stg_employees'),
    ('quality.check_runs', 'table', (SELECT max(audit_rows) FROM sizes), 0, '')
) relations(relation_name, relation_kind, row_count, test_count, built_from)
WHERE EXISTS (FROM raw)
