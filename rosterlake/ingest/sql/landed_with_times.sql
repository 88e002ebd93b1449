-- The landed records with their change time read, and whether they are set aside because it can't be.
SELECT *,
       CASE WHEN regexp_full_match(updated_at, ' *\d{4}-\d\d?-\d\d? ([01]?\d|2[0-3]):[0-5]\d:[0-5]\d *')
            THEN try_strptime(trim(updated_at, ' '), '%Y-%m-%d %H:%M:%S') END AS changed_at,
       updated_at IS NOT NULL AND changed_at IS NULL AS set_aside
FROM landed_employees
