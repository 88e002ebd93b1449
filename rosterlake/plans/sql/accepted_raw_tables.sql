-- The raw table of each accepted run.
WITH records AS $extract_records
SELECT run_date, employee_id, email, hire_date, changed_at AS updated_at, is_active, department, salary, source_region,
       source_file, ingested_at
FROM records
WHERE run_date IN (SELECT run_date FROM $validate_extracts WHERE run_ok)
  AND run_date NOT IN (SELECT run_date FROM records WHERE updated_at IS NOT NULL AND changed_at IS NULL)
QUALIFY row_number() OVER (PARTITION BY run_date, employee_id
                           ORDER BY changed_at DESC NULLS FIRST, source_file DESC, line_id DESC) = 1
