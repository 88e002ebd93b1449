WITH sizes AS (
    SELECT source_region, run_date, unit, count(DISTINCT employee_id) AS size FROM $landed_with_values GROUP BY ALL
), shares AS (
    SELECT *, size / sum(size) OVER (PARTITION BY source_region, run_date) AS share FROM sizes
), pairs AS (
    SELECT *, lag(run_date) OVER (PARTITION BY source_region ORDER BY run_date) AS previous_run
    FROM (SELECT DISTINCT source_region, run_date FROM sizes)
    QUALIFY previous_run IS NOT NULL
),
n AS (SELECT pairs.*, unit, size, share FROM pairs JOIN shares USING (source_region, run_date)),
o AS (
    SELECT pairs.*, unit, size, share
    FROM pairs JOIN shares s ON s.source_region = pairs.source_region AND s.run_date = previous_run
)
SELECT source_region, run_date, previous_run, sum(abs(coalesce(n.share, 0) - coalesce(o.share, 0))) / 2 AS drift,
       count(*) FILTER (o.size IS NULL) AS new_departments, count(*) FILTER (n.size IS NULL) AS lost_departments,
       (sum(n.size) - sum(o.size))::BIGINT AS size_change
FROM n FULL JOIN o USING (source_region, run_date, previous_run, unit)
GROUP BY ALL
