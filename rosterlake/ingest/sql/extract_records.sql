-- The non-empty lines of the extracts, split and assigned to columns by their file's header.
WITH split AS (
    SELECT *,
           regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"(?:[^",][^,]*)?|[^",][^,]*|),', 1) AS quoted,
           regexp_full_match(record_text || ',', '(("(?:[^"]|"")*"(?:[^",][^,]*)?|[^",][^,]*|),)*') AS closed
    FROM extract_lines JOIN $extract_headers USING (file_id)
    WHERE record_text <> ''
), unquoted AS (
    SELECT *, [
        CASE WHEN field LIKE '"%'
             THEN replace(regexp_extract(field, '(?s)^"((?:[^"]|"")*)"(.*)', 1), '""', '"')
                  || regexp_extract(field, '(?s)^"((?:[^"]|"")*)"(.*)', 2)
             ELSE field END
        FOR field IN quoted
    ] AS texts
    FROM split
), read AS (
    SELECT *, [
        CASE WHEN text NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>',
                               '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN text END
        FOR text IN texts
    ] AS fields
    FROM unquoted
)
SELECT line_id, file_id, run_date, record_text, header, fields, source_region,
       file_name AS source_file, arrived_at AS ingested_at,
       NOT closed OR len(fields) > len(header) AS malformed,
       fields[list_position(header, 'employee_id')] AS employee_id,
       fields[list_position(header, 'email')] AS email,
       fields[list_position(header, 'hire_date')] AS hire_date,
       fields[list_position(header, 'updated_at')] AS updated_at,
       fields[list_position(header, 'is_active')] AS is_active,
       fields[list_position(header, 'department')] AS department,
       fields[list_position(header, 'salary')] AS salary,
       CASE WHEN regexp_full_match(updated_at, ' *\d{4}-\d\d?-\d\d? ([01]?\d|2[0-3]):[0-5]\d:[0-5]\d *')
            THEN try_strptime(trim(updated_at, ' '), '%Y-%m-%d %H:%M:%S') END AS changed_at
FROM read
