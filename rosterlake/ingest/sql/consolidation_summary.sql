WITH runs AS (
    SELECT run_date, count(*) AS rows_read, count(*) FILTER (set_aside) AS rows_rejected,
           count(DISTINCT employee_id) FILTER (NOT set_aside) AS rows_loaded,
           list_sort(list(DISTINCT source_region)) AS present
    FROM $landed_with_times
    GROUP BY run_date
), pairs AS (SELECT *, lag(present) OVER (ORDER BY run_date) AS earlier FROM runs)
SELECT run_date, rows_read, rows_rejected, rows_loaded, rows_read - rows_rejected - rows_loaded AS rows_deduplicated,
       array_to_string(present, ',') AS regions,
       coalesce(array_to_string([r FOR r IN earlier IF NOT list_contains(present, r)], ','), '') AS missing_regions
FROM pairs
