WITH runs AS (
    SELECT *, date_trunc('week', generated_at)::DATE AS week_start FROM check_runs
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY generated_at DESC, blocking_failures DESC, warnings DESC,
                               passed DESC, total_checks DESC) = 1
)
SELECT week_start, count(*) AS runs, count(*) FILTER (blocking_failures > 0) AS blocked_runs,
       count(*) FILTER (NOT blocking_failures > 0 AND warnings > 0) AS warned_runs,
       sum(passed) / nullif(sum(total_checks), 0) AS pass_rate,
       (SELECT sum(recent.passed) / nullif(sum(recent.total_checks), 0) FROM runs recent
        WHERE recent.week_start BETWEEN this.week_start - 21 AND this.week_start) AS pass_rate_4w
FROM runs this
GROUP BY week_start
