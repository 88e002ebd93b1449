WITH versions AS (
    SELECT *, min(updated_at) FILTER (NOT is_active) OVER (PARTITION BY employee_id ORDER BY updated_at DESC)
           AS ended_at
    FROM $employee_versions
), spells AS (
    SELECT employee_id, min(updated_at) AS started_at, ended_at, count(DISTINCT department) AS departments
    FROM versions
    WHERE is_active
    GROUP BY employee_id, ended_at
)
SELECT employee_id, row_number() OVER in_time AS spell_no, started_at, ended_at, departments,
       (started_at::DATE - (lag(ended_at) OVER in_time)::DATE)::INT AS days_away
FROM spells
WINDOW in_time AS (PARTITION BY employee_id ORDER BY started_at)
