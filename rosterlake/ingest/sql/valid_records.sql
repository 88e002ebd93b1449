SELECT * FROM $extract_records WHERE file_id IN (SELECT file_id FROM $validate_extracts WHERE verdict = 'ok')
