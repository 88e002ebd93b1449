SELECT * EXCLUDE (run_date) FROM $staged_runs WHERE run_date = (SELECT max(run_date) FROM landed_employees)
