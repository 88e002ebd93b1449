WITH records AS $valid_records,
names AS (SELECT DISTINCT run_date, unnest(header) AS column_name FROM records),
cells AS (
    SELECT run_date, column_name, file_id, list_contains(header, column_name) AS offered,
           fields[list_position(header, column_name)] AS value
    FROM names JOIN records USING (run_date)
)
SELECT run_date, column_name,
       column_name IN ('employee_id', 'email', 'hire_date', 'updated_at', 'is_active', 'department', 'salary')
           AS is_required,
       count(DISTINCT file_id) FILTER (offered) AS files_with_column,
       count(value) AS filled_rows,
       count(*) - count(value) AS null_rows,
       count(DISTINCT value) AS distinct_values
FROM cells
GROUP BY run_date, column_name
