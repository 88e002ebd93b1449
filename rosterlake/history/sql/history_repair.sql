WITH kept AS (
    SELECT * FROM stored_versions
    WHERE coalesce(valid_to > valid_from, true)
    QUALIFY version_id = max(version_id) OVER (PARTITION BY employee_id, valid_from)
), compared AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY employee_id ORDER BY valid_from) AS next_start,
           coalesce(next_start < coalesce(valid_to, 'infinity'), false) AS was_shortened
    FROM kept
)
SELECT * EXCLUDE (next_start) REPLACE (CASE WHEN was_shortened THEN next_start ELSE valid_to END AS valid_to)
FROM compared
