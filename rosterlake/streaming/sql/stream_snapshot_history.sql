SELECT employee_id, valid_from, valid_to, email, department, salary, is_active FROM $history_from_changes
