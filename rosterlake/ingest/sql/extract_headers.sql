-- The files named like extracts, with their region and column names.
SELECT *,
       substr(file_name, 11, length(file_name) - 14) AS source_region,
       coalesce([
           CASE WHEN name LIKE '"%'
               THEN replace(regexp_replace(name, '(?s)^"((?:[^"]|"")*)"', '\1'), '""', '"') ELSE name END
           FOR name IN regexp_extract_all(header_line || ',', '("(?:[^"]|"")*"(?:[^",][^,]*)?|[^",][^,]*|),', 1)
       ], []) AS header
FROM extract_files
WHERE starts_with(file_name, 'employees_') AND ends_with(file_name, '.csv')
