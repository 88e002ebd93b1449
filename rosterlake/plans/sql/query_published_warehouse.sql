WITH staged AS $stage_employees, fact AS $fact_active_full_refresh, months AS $headcount_monthly
SELECT department, loaded_at,
       (SELECT count(*) FROM staged WHERE department = d.department) AS staged_rows,
       (SELECT count(*) FROM fact WHERE department = d.department) AS fact_rows,
       (SELECT coalesce(sum(salary), 0) FROM fact WHERE department = d.department) AS salary_sum,
       heads AS headcount, row_number() OVER (ORDER BY heads DESC, department) AS size_rank
FROM (SELECT DISTINCT department, loaded_at,
             (SELECT coalesce(sum(headcount), 0)::BIGINT FROM months WHERE department = dim.department) AS heads
      FROM $dim_departments dim) d
