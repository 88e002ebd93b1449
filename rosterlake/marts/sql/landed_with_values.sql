-- The landed records with every typed field read; null where it can't be.
SELECT *,
       CASE WHEN regexp_full_match(hire_date, ' *\d{4}-\d\d?-\d\d? *')
            THEN try_strptime(trim(hire_date, ' '), '%Y-%m-%d')::DATE END AS hired_on,
       CASE WHEN lower(trim(is_active, ' ')) IN ('true', 't', 'yes', 'y', '1') THEN true
            WHEN lower(trim(is_active, ' ')) IN ('false', 'f', 'no', 'n', '0') THEN false END AS flag,
       CASE WHEN regexp_full_match(salary, ' *[+-]?\d+(\.\d+)? *')
            THEN try_cast(trim(salary, ' ') AS DECIMAL(28, 6)) END AS amount,
       md5(employee_id || '-' || coalesce(email, '_dbt_null_')) AS employee_sk,
       lower(trim(email, ' ')) AS address,
       coalesce(nullif(lower(trim(department, ' ')), ''), 'unknown') AS unit
FROM $landed_with_times
