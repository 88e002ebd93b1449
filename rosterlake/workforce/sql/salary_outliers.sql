WITH centred AS (
    SELECT *, count(*) OVER peers AS group_size, median(salary::DECIMAL(34, 9)) OVER peers AS middle
    FROM $current_records
    WHERE is_active AND salary IS NOT NULL
    WINDOW peers AS (PARTITION BY department, source_region)
), spread AS (
    SELECT *, median(abs(salary - middle)) OVER (PARTITION BY department, source_region) AS deviation FROM centred
)
SELECT employee_id, department, source_region, salary, middle::DOUBLE AS median_salary, deviation::DOUBLE AS mad,
       (salary - middle)::DOUBLE / deviation::DOUBLE AS score
FROM spread
WHERE group_size >= 5 AND deviation > 0 AND abs(salary - middle) > 6 * deviation
