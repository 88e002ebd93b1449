WITH RECURSIVE states AS MATERIALIZED (
    SELECT employee_id, month_start, CASE WHEN is_active THEN 'in ' || department ELSE 'out' END AS state
    FROM $month_end_states
    WHERE month_start >= DATE '2024-12-01'
), steps AS (
    SELECT o.state AS origin, n.state AS destination, count(*) / sum(count(*)) OVER (PARTITION BY o.state) AS chance
    FROM states o JOIN states n ON n.employee_id = o.employee_id AND n.month_start = o.month_start + INTERVAL 1 MONTH
    GROUP BY o.state, n.state
), projected(state, months_ahead, expected) AS (
    SELECT state, 0, count(*)::DOUBLE FROM states WHERE month_start = DATE '2025-12-01' GROUP BY state
    UNION ALL
    SELECT coalesce(destination, state), months_ahead + 1, sum(expected * coalesce(chance, 1))
    FROM projected LEFT JOIN steps ON origin = state
    WHERE months_ahead < 12
    GROUP BY ALL
)
SELECT substr(state, 4) AS department, months_ahead, coalesce(expected, 0) AS expected_headcount
FROM (SELECT state, unnest(range(1, 13))::INT AS months_ahead
      FROM (SELECT DISTINCT state FROM states WHERE state <> 'out'))
LEFT JOIN projected USING (state, months_ahead)
