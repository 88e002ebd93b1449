SELECT file_id, v.run_date, v.source_region, verdict = 'ok' AS landed, count(line_id) AS landed_rows,
       count(DISTINCT employee_id) AS employees
FROM $validate_extracts v LEFT JOIN $valid_records USING (file_id)
GROUP BY ALL
