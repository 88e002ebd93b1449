SELECT department, count(*) AS employees, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       CASE WHEN count(DISTINCT salary) > 1 THEN regr_r2(y, x) END AS r_squared
FROM (
    SELECT *, ln(salary::DOUBLE) AS y, (DATE '2026-01-07' - hire_date) / 365.25 AS x
    FROM $current_records
    WHERE is_active AND salary > 0 AND hire_date <= DATE '2026-01-07'
)
GROUP BY department
HAVING count(*) >= 3 AND count(DISTINCT hire_date) >= 2
