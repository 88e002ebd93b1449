WITH counted AS (
    SELECT f.file_id, f.run_date, f.source_region,
           count(r.line_id) AS row_count,
           count(r.line_id) FILTER (r.malformed) AS malformed_rows,
           coalesce(array_to_string([
               name FOR name IN ['department', 'email', 'employee_id', 'hire_date', 'is_active', 'salary', 'updated_at']
               IF NOT list_contains(f.header, name)
           ], ','), '') AS missing_columns,
           count(r.line_id) FILTER (NOT r.malformed AND r.employee_id IS NULL) AS null_ids
    FROM $extract_headers f LEFT JOIN $extract_records r USING (file_id)
    GROUP BY f.file_id, f.run_date, f.source_region, f.header
), decided AS (
    SELECT *, CASE WHEN malformed_rows > 0 THEN 'malformed' WHEN missing_columns <> '' THEN 'missing_columns'
                   WHEN row_count = 0 THEN 'empty' WHEN null_ids > 0 THEN 'null_id' ELSE 'ok' END AS verdict
    FROM counted
)
SELECT *, bool_and(verdict = 'ok') OVER (PARTITION BY run_date) AS run_ok FROM decided
