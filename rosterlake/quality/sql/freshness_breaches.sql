WITH gaps AS (
    SELECT source_region, received_at AS silent_from,
           lead(received_at, 1, TIMESTAMP '2026-01-07') OVER (PARTITION BY source_region ORDER BY received_at)
               AS silent_until
    FROM (SELECT DISTINCT source_region, received_at FROM employee_changes WHERE received_at < TIMESTAMP '2026-01-07')
)
SELECT *, floor(epoch(silent_until - silent_from))::BIGINT AS silent_seconds,
       CASE WHEN silent_until > silent_from + INTERVAL 24 HOUR THEN 'error' ELSE 'warn' END AS status,
       silent_until = TIMESTAMP '2026-01-07' AS ongoing
FROM gaps
WHERE silent_until > silent_from + INTERVAL 12 HOUR
