SELECT * FROM check_results
QUALIFY row_number() OVER (PARTITION BY run_id, check_id ORDER BY finished_at DESC, result_id DESC) = 1
