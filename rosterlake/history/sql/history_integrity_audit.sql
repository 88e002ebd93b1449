WITH tested AS (
    SELECT *,
           max(coalesce(valid_to, 'infinity')) OVER (in_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach,
           bool_or(valid_to IS NULL) OVER (in_time ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS open_later
    FROM stored_versions
    WHERE coalesce(valid_to > valid_from, true)
    WINDOW in_time AS (PARTITION BY employee_id ORDER BY valid_from, version_id)
), findings AS (
    SELECT version_id, 'empty_interval' AS finding FROM stored_versions WHERE valid_to <= valid_from
    UNION ALL SELECT version_id, 'overlap' FROM tested WHERE valid_from < reach
    UNION ALL SELECT version_id, 'gap' FROM tested WHERE valid_from > reach
    UNION ALL SELECT version_id, 'extra_open' FROM tested WHERE valid_to IS NULL AND open_later
)
SELECT version_id, finding, employee_id, valid_from, valid_to FROM findings JOIN stored_versions USING (version_id)
