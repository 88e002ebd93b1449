-- The rows that each landed run writes into the fact.
-- Before a run, the fact's mark is the newest change among the first run's candidates and later ones past the mark.
WITH candidates AS (SELECT * FROM $enriched_runs WHERE is_active AND salary >= 0),
marks AS (
    SELECT run_date,
           coalesce((SELECT max(updated_at) FROM candidates c WHERE c.run_date < runs.run_date), TIMESTAMP '1900-01-01')
               AS mark,
           run_date = min(run_date) OVER () AS is_first
    FROM (SELECT DISTINCT run_date FROM landed_employees) runs
)
SELECT * FROM candidates JOIN marks USING (run_date) WHERE is_first OR updated_at > mark
