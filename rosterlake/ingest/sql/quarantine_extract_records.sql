SELECT line_id, file_id, record_text,
       CASE WHEN missing_columns <> '' THEN 'missing_columns' WHEN malformed THEN 'malformed'
            WHEN employee_id IS NULL THEN 'null_id'
            WHEN updated_at IS NOT NULL AND changed_at IS NULL THEN 'bad_updated_at' END AS reason
FROM $extract_records JOIN $validate_extracts USING (file_id)
WHERE reason IS NOT NULL
