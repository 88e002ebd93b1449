SELECT * EXCLUDE (run_date) FROM $accepted_raw_tables QUALIFY run_date = max(run_date) OVER ()
