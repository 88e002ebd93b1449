-- The history that a snapshot of each run's `sources` leaves, for the run dates in `runs`.
-- Within an unbroken presence of an employee, a version opens whenever the change time reaches a new high.
WITH calendar AS (
    SELECT run_date, row_number() OVER (ORDER BY run_date) AS run_no,
           lead(run_date) OVER (ORDER BY run_date) AS next_run
    FROM runs
), present AS (
    SELECT *, run_no - row_number() OVER (PARTITION BY employee_id ORDER BY run_no) AS presence
    FROM sources JOIN calendar USING (run_date)
), opening AS (
    SELECT *, first_value(next_run) OVER (PARTITION BY employee_id, presence ORDER BY run_no DESC) AS missed_run
    FROM present
    QUALIFY updated_at IS NOT NULL AND coalesce(updated_at > max(updated_at) OVER (
        PARTITION BY employee_id, presence ORDER BY run_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
), ending AS (
    SELECT *, coalesce(lead(updated_at) OVER (PARTITION BY employee_id, presence ORDER BY run_no),
                       (missed_run + 1)::TIMESTAMP) AS ends_at
    FROM opening
), placed AS (
    SELECT *, greatest(updated_at, max(greatest(updated_at, ends_at)) OVER (
        PARTITION BY employee_id ORDER BY run_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS valid_from
    FROM ending
)
SELECT *, run_date AS opened_run, CASE WHEN ends_at IS NOT NULL THEN greatest(ends_at, valid_from) END AS valid_to
FROM placed
