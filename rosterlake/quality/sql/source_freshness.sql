WITH latest AS (
    SELECT source_region, max(ingested_at) AS last_ingested_at FROM landed_employees GROUP BY source_region
    UNION ALL SELECT NULL, max(ingested_at) FROM landed_employees
)
SELECT *, floor(epoch(TIMESTAMP '2026-01-07' - last_ingested_at))::BIGINT AS age_seconds,
       CASE WHEN last_ingested_at >= TIMESTAMP '2026-01-06 12:00:00' THEN 'pass'
            WHEN last_ingested_at >= TIMESTAMP '2026-01-06 00:00:00' THEN 'warn' ELSE 'error' END AS status
FROM latest
