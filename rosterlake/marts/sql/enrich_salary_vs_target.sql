SELECT * EXCLUDE (run_date) FROM $enriched_runs WHERE run_date = (SELECT max(run_date) FROM landed_employees)
