WITH batch AS (
    SELECT * FROM $fact_active_full_refresh
    WHERE updated_at > (SELECT coalesce(max(updated_at), TIMESTAMP '1900-01-01') FROM stored_fact)
)
SELECT * FROM batch
UNION ALL BY NAME
SELECT * EXCLUDE (cost_center) FROM stored_fact ANTI JOIN batch USING (employee_id)
