WITH fates AS (
    SELECT run_date, source_region,
           CASE WHEN set_aside THEN 'set_aside'
                WHEN record_id NOT IN (SELECT record_id FROM $consolidate_last_write_wins) THEN 'overwritten'
                WHEN flag IS NOT TRUE THEN 'not_active'
                WHEN amount IS NULL THEN 'no_salary'
                WHEN amount < 0 THEN 'below_floor'
                ELSE 'qualifying' END AS fate
    FROM $landed_with_values
)
SELECT run_date, source_region, count(*) AS landed,
       count(*) FILTER (fate = 'set_aside') AS set_aside,
       count(*) FILTER (fate = 'overwritten') AS overwritten,
       count(*) FILTER (fate = 'not_active') AS not_active,
       count(*) FILTER (fate = 'no_salary') AS no_salary,
       count(*) FILTER (fate = 'below_floor') AS below_floor,
       count(*) FILTER (fate = 'qualifying') AS qualifying
FROM fates
GROUP BY ALL
