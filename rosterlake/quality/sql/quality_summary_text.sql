SELECT run_id,
       'Data quality: ' || count(check_id) FILTER (failing = 0) || '/' || count(check_id) || ' checks passed.'
       || coalesce(string_agg(
              chr(10) || '  - [' || upper(severity) || '] ' || check_name || ': ' || failing || ' failing row(s) — '
              || description, '' ORDER BY check_id) FILTER (failing <> 0), '') AS summary
FROM $run_outcomes
GROUP BY run_id
