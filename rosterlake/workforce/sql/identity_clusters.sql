WITH RECURSIVE uses AS (
    SELECT employee_id, lower(trim(email, ' ')) AS address FROM employee_changes
    UNION SELECT employee_id, lower(trim(email, ' ')) FROM landed_employees
), personal AS (
    SELECT * FROM uses WHERE address <> '' QUALIFY count(*) OVER (PARTITION BY address) <= 5
), links AS MATERIALIZED (
    SELECT DISTINCT a.employee_id AS one, b.employee_id AS other FROM personal a JOIN personal b USING (address)
), reach(employee_id, reached) AS (
    SELECT DISTINCT employee_id, employee_id FROM uses
    UNION SELECT employee_id, other FROM reach JOIN links ON one = reached
)
SELECT employee_id, min(reached) AS cluster_id, count(*) OVER (PARTITION BY min(reached)) AS cluster_size
FROM reach
GROUP BY employee_id
