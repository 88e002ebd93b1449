"""DataFrame transformations that build the mart models from staged data."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.cleaning import surrogate_key
from rosterlake.functions.times import (
    month_start,
    timestamp_ntz_literal,
    years_of_service,
)
from rosterlake.marts.targets import (
    TARGET_COLUMNS,
    Targets,
    salary_vs_target,
    with_targets,
)

# Employee fields shared by every layout of the fact table.
FACT_FIELDS = (
    "employee_id",
    "email",
    "hire_date",
    "updated_at",
    "department",
    "salary",
)

HEADCOUNT_SCHEMA = (
    "hired_month date, department string, headcount bigint, loaded_at timestamp_ntz"
)


def qualifies_for_fact(salary_floor: int | Decimal = 0) -> Column:
    """Return a predicate for active employees earning at least the floor. A null flag or salary doesn't qualify."""
    return F.col("is_active") & (F.col("salary") >= salary_floor)


def with_hired_month(df: DataFrame) -> DataFrame:
    """Add ``hired_month``, the hire date truncated to the first day of the month."""
    return df.withColumn("hired_month", month_start("hire_date"))


def enrich_employees(staged: DataFrame, targets: Targets) -> DataFrame:
    """Add department targets and ``salary_vs_target`` to all staged employees, including inactive ones."""
    return with_targets(staged, targets).withColumn(
        "salary_vs_target", salary_vs_target()
    )


def build_department_dimension(
    staged: DataFrame, targets: Targets, run_time: datetime
) -> DataFrame:
    """Return the distinct departments in staging with their surrogate keys and targets."""
    return with_targets(staged.select("department").distinct(), targets).select(
        surrogate_key("department").alias("department_sk"),
        "*",
        timestamp_ntz_literal(run_time).alias("loaded_at"),
    )


def build_active_fact(
    enriched: DataFrame, run_time: datetime, salary_floor: int | Decimal = 0
) -> DataFrame:
    """Build fact rows for qualifying employees, with tenure as of ``run_time``."""
    loaded_at = timestamp_ntz_literal(run_time)
    return enriched.filter(qualifies_for_fact(salary_floor)).select(
        "employee_sk",
        *FACT_FIELDS,
        "salary_vs_target",
        *TARGET_COLUMNS,
        years_of_service("hire_date", loaded_at).alias("years_of_service"),
        loaded_at.alias("loaded_at"),
    )


def build_monthly_headcount(fact: DataFrame, run_time: datetime) -> DataFrame:
    """Count distinct employees by hire month and department. Null months and departments form their own groups."""
    return (
        with_hired_month(fact)
        .groupBy("hired_month", "department")
        .agg(F.count_distinct("employee_id").alias("headcount"))
        .withColumn("loaded_at", timestamp_ntz_literal(run_time))
    )
