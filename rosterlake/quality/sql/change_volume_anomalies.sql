WITH counts AS (
    SELECT source_region, received_at::DATE AS day, count(DISTINCT change_id) AS sent FROM employee_changes GROUP BY ALL
), days AS (
    SELECT source_region,
           unnest(generate_series(DATE '2024-02-26', DATE '2026-01-06', INTERVAL 1 DAY))::DATE AS received_day
    FROM (SELECT DISTINCT source_region FROM employee_changes)
), compared AS (
    SELECT d.source_region, received_day, max(coalesce(sent, 0)) FILTER (weeks_back = 0) AS changes,
           median(coalesce(sent, 0)) FILTER (weeks_back > 0) AS expected
    FROM (SELECT *, unnest(range(9))::INT AS weeks_back FROM days) d
    LEFT JOIN counts c ON c.source_region = d.source_region AND c.day = received_day - 7 * weeks_back
    GROUP BY ALL
)
SELECT *, CASE WHEN abs(changes - expected) >= 3 AND changes < expected / 2 THEN 'drop'
               WHEN abs(changes - expected) >= 3 AND changes > expected * 2 THEN 'spike' ELSE 'normal' END AS status
FROM compared
