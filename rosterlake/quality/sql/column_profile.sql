WITH cells AS (
    SELECT run_date, source_region,
           unnest(['employee_id', 'email', 'hire_date', 'updated_at', 'is_active', 'department', 'salary'])
               AS column_name,
           unnest([employee_id, email, hire_date, updated_at, is_active, department, salary]) AS value
    FROM landed_employees
), counted AS (
    SELECT *, count(value) OVER (PARTITION BY run_date, source_region, column_name, value) AS copies FROM cells
)
SELECT run_date, source_region, column_name, count(*) AS row_count, count(*) - count(value) AS null_rows,
       count(*) FILTER (value <> trim(value, ' ')) AS padded_rows, count(DISTINCT value) AS distinct_values,
       max(length(value))::INT AS max_length, first(value ORDER BY copies DESC, value) AS top_value,
       max(copies) AS top_rows
FROM counted
GROUP BY run_date, source_region, column_name
