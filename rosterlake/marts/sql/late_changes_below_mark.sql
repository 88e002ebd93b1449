WITH loadable AS (
    SELECT DISTINCT change_id, employee_id, updated_at, received_at::DATE AS day
    FROM employee_changes
    WHERE updated_at IS NOT NULL AND is_active AND salary >= 0
), marked AS (
    SELECT *,
           max(updated_at) OVER (ORDER BY day RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS high_water_mark,
           max(updated_at) OVER (PARTITION BY employee_id ORDER BY day RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS own
    FROM loadable
)
SELECT change_id, employee_id, updated_at, high_water_mark,
       (epoch_us(high_water_mark) - epoch_us(updated_at)) // 1000000 AS seconds_behind,
       coalesce(own >= updated_at, false) AS superseded
FROM marked
WHERE updated_at <= high_water_mark
