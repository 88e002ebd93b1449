"""Prepare department planning targets and compare salaries against them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.text import normalize_text
from rosterlake.operators.joins import Lookup

TARGET_COLUMNS = ("target_avg_salary", "target_headcount")
SALARY_CLASSES = ("above_target", "below_target", "no_target")

# Either the raw targets or a lookup from :func:`build_target_lookup` that can be reused across joins.
Targets = DataFrame | Lookup


def salary_vs_target() -> Column:
    """Classify each row as one of ``SALARY_CLASSES``. A null salary counts as below target if a target exists."""
    salary = F.col("salary")
    target = F.col("target_avg_salary")
    return (
        F.when(target.isNull(), "no_target")
        .when(salary >= target, "above_target")
        .otherwise("below_target")
    )


def normalize_targets(targets: DataFrame) -> DataFrame:
    """Normalize department names and drop null ones. Rows that normalize to the same name are not deduplicated."""
    return targets.select(
        normalize_text("department").alias("department"), *TARGET_COLUMNS
    ).dropna(subset="department")


def deduplicate_targets(targets: DataFrame) -> DataFrame:
    """Return one row per department with the maximum of each target column."""
    return (
        normalize_targets(targets)
        .groupBy("department")
        .agg(*(F.max(name).alias(name) for name in TARGET_COLUMNS))
    )


def build_target_lookup(targets: Targets) -> Lookup:
    """Build a lookup from :func:`normalize_targets`, measuring its size once. An existing lookup is returned as is."""
    return (
        targets
        if isinstance(targets, Lookup)
        else Lookup.measure(normalize_targets(targets))
    )


def with_targets(df: DataFrame, targets: Targets) -> DataFrame:
    """Left-join the targets on department. Duplicate targets fan out rows, and unmatched rows get null targets."""
    return (
        build_target_lookup(targets)
        .join(df, ["department"], "left")
        .select(*df.columns, *TARGET_COLUMNS)
    )


def audit_targets(targets: DataFrame, staged: DataFrame) -> DataFrame:
    """Flag missing, unused, duplicate or invalid targets for each department that has employees or a target."""
    target_rows = F.col("target_rows")
    employees = F.col("employees")
    valid_count = F.count_if(
        (F.col("target_avg_salary") >= 0) & (F.col("target_headcount") >= 0)
    ).alias("usable")
    target_counts = (
        normalize_targets(targets)
        .groupBy("department")
        .agg(F.count("*").alias("target_rows"), valid_count)
    )
    employee_counts = staged.groupBy("department").agg(F.count("*").alias("employees"))
    finding = (
        F.when(target_rows == 0, "no_target")
        .when(employees == 0, "unused")
        .when(target_rows > 1, "fan_out")
        .when(F.col("usable") == 0, "bad_value")
        .otherwise("ok")
    )
    return (
        target_counts.join(employee_counts, "department", "full")
        .fillna(0)
        .withColumns(
            {
                "joined_rows": employees * F.greatest(target_rows, F.lit(1)),
                "finding": finding,
            }
        )
        .drop("usable")
    )
