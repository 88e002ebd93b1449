WITH moves AS (
    SELECT date_trunc('month', updated_at)::DATE AS month_start, CASE WHEN is_active THEN department END AS place,
           lag(place) OVER (PARTITION BY employee_id ORDER BY updated_at) AS old_place
    FROM $employee_versions
), events AS (
    SELECT month_start, place AS department, 'joiner' AS kind FROM moves WHERE place IS NOT NULL AND old_place IS NULL
    UNION ALL SELECT month_start, old_place, 'leaver' FROM moves WHERE place IS NULL AND old_place IS NOT NULL
    UNION ALL SELECT month_start, place, 'in' FROM moves WHERE place <> old_place
    UNION ALL SELECT month_start, old_place, 'out' FROM moves WHERE place <> old_place
), counted AS (
    SELECT month_start, department, count(*) FILTER (kind = 'joiner') AS joiners,
           count(*) FILTER (kind = 'leaver') AS leavers, count(*) FILTER (kind = 'in') AS transfers_in,
           count(*) FILTER (kind = 'out') AS transfers_out
    FROM events
    GROUP BY month_start, department
)
SELECT *, (sum(joiners + transfers_in - leavers - transfers_out)
           OVER (PARTITION BY department ORDER BY month_start))::BIGINT AS closing_headcount
FROM counted
