-- DuckDB's levenshtein counts bytes, so it only narrows the pairs; the test of single edits counts code points.
WITH current AS $current_records,
close AS MATERIALIZED (
    SELECT a.employee_id AS employee_id_a, b.employee_id AS employee_id_b, hire_date, department,
           a.email AS one, b.email AS other
    FROM current a JOIN current b USING (hire_date, department)
    WHERE a.employee_id < b.employee_id AND levenshtein(a.email, b.email) <= 4
)
SELECT DISTINCT employee_id_a, employee_id_b, hire_date, department, (one <> other)::INT AS edit_distance
FROM (SELECT *, unnest(range(length(one) + 1)) AS shared FROM close)
WHERE left(one, shared) = left(other, shared)
  AND (substr(one, shared + 2) IN (substr(other, shared + 1), substr(other, shared + 2))
       OR substr(one, shared + 1) = substr(other, shared + 2))
