-- Every cell of the usable tables as text, so that the checks can name their columns as data.
WITH cells AS (
    SELECT 'stored_fact' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM stored_fact)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'employee_changes', * FROM (SELECT COLUMNS(*)::VARCHAR FROM employee_changes)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'department_targets', * FROM (SELECT COLUMNS(*)::VARCHAR FROM department_targets)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), counted AS (
    SELECT table_name, column_name, value, count(*) AS copies FROM cells GROUP BY ALL
), layout AS (
    SELECT 'stored_fact' AS table_name, column_name, column_type FROM (DESCRIBE stored_fact)
    UNION ALL SELECT 'employee_changes', column_name, column_type FROM (DESCRIBE employee_changes)
    UNION ALL SELECT 'department_targets', column_name, column_type FROM (DESCRIBE department_targets)
), runnable AS (
    SELECT q.*
    FROM quality_checks q JOIN layout ON table_name = target_table AND column_name = target_column
    WHERE rule_kind IN ('not_null', 'unique')
       OR rule_kind = 'non_negative' AND regexp_matches(column_type, 'INT|DECIMAL')
       OR rule_kind = 'accepted_values' AND column_type = 'VARCHAR' AND rule_args IS NOT NULL
       OR rule_kind = 'relationships' AND column_type = 'VARCHAR'
          AND rule_args IN (SELECT [table_name, column_name] FROM layout WHERE column_type = 'VARCHAR')
), outcomes AS (
    SELECT check_id, coalesce(sum(CASE
               WHEN c.value IS NULL THEN CASE WHEN rule_kind = 'not_null' THEN c.copies END
               WHEN rule_kind = 'unique' AND c.copies > 1 THEN 1
               WHEN rule_kind = 'non_negative' AND starts_with(c.value, '-') THEN c.copies
               WHEN rule_kind = 'accepted_values' AND NOT list_contains(rule_args, c.value) THEN c.copies
               WHEN rule_kind = 'relationships' AND parent.value IS NULL THEN c.copies END), 0) AS failures
    FROM runnable
    LEFT JOIN counted c ON c.table_name = target_table AND c.column_name = target_column
    LEFT JOIN counted parent
        ON parent.table_name = rule_args[1] AND parent.column_name = rule_args[2] AND parent.value = c.value
    GROUP BY check_id
    UNION ALL
    SELECT check_id, (target_table NOT IN (SELECT table_name FROM counted))::INT
    FROM quality_checks
    WHERE rule_kind = 'not_empty' AND target_table IN (SELECT table_name FROM layout)
)
SELECT check_id, check_name, severity, coalesce(failures, -1)::BIGINT AS failing_rows, failing_rows = 0 AS passed
FROM quality_checks LEFT JOIN outcomes USING (check_id)
