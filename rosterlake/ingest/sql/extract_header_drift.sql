WITH files AS (
    SELECT *, list_filter(header, lambda name, place: list_position(header, name) = place) AS names
    FROM $extract_headers
), pairs AS (
    SELECT *, lag(file_id) OVER deliveries AS previous_file_id, lag(names) OVER deliveries AS old_names
    FROM files
    WINDOW deliveries AS (PARTITION BY file_name ORDER BY run_date, file_id)
)
SELECT file_id, file_name, run_date, previous_file_id,
       coalesce(array_to_string(list_sort([n FOR n IN names IF NOT list_contains(old_names, n)]), ','), '')
           AS added_columns,
       coalesce(array_to_string(list_sort([n FOR n IN old_names IF NOT list_contains(names, n)]), ','), '')
           AS dropped_columns,
       [n FOR n IN names IF list_contains(old_names, n)] <> [n FOR n IN old_names IF list_contains(names, n)]
           AS reordered,
       (SELECT count(*) FROM extract_lines l WHERE l.file_id = pairs.file_id AND record_text <> '') AS affected_lines
FROM pairs
WHERE previous_file_id IS NOT NULL AND names <> old_names
