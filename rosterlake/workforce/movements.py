"""Workforce movements: hires, transfers, exits and rehires."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.functions.cleaning import UNKNOWN_DEPARTMENT
from rosterlake.functions.columns import stack_rows
from rosterlake.functions.times import month_start
from rosterlake.history.feed import build_versions
from rosterlake.operators.sequences import (
    last_non_null,
    last_non_null_before,
    lag_value,
    running_sum,
)


def place() -> Column:
    """Return the department if the employee version is active, otherwise null."""
    return F.when(F.col("is_active"), F.col("department"))


def compute_monthly_movements(changes: DataFrame) -> DataFrame:
    """Compute joiners, leavers, transfers and closing headcount for each month and department with any movement."""
    # Unpivot each movement into an inbound row for the destination and an outbound row for the origin.
    movement_rows = stack_rows(
        ["department", "arrives", "is_transfer"],
        ["destination", F.lit(True), F.isnotnull("origin")],
        ["origin", F.lit(False), F.isnotnull("destination")],
    )
    is_inbound = F.col("arrives")
    is_transfer = F.col("is_transfer")
    net_change = (
        F.col("joiners")
        - F.col("leavers")
        + F.col("transfers_in")
        - F.col("transfers_out")
    )
    return (
        build_versions(
            changes, ["is_active", "department"], {"origin": lag_value(place())}
        )
        .withColumn("destination", place())
        .filter("origin IS DISTINCT FROM destination")
        .select(month_start("updated_at").alias("month_start"), movement_rows)
        .filter("department IS NOT NULL")
        .groupBy("month_start", "department")
        .agg(
            F.count_if(is_inbound & ~is_transfer).alias("joiners"),
            F.count_if(~is_inbound & ~is_transfer).alias("leavers"),
            F.count_if(is_inbound & is_transfer).alias("transfers_in"),
            F.count_if(~is_inbound & is_transfer).alias("transfers_out"),
        )
        .withColumn(
            "closing_headcount",
            F.sum(net_change).over(
                Window.partitionBy("department").orderBy("month_start")
            ),
        )
    )


def build_transfer_matrix(changes: DataFrame) -> DataFrame:
    """Count transfers between known departments, with their share of outbound transfers and mean salary ratio."""
    known_department = F.nullif(place(), F.lit(UNKNOWN_DEPARTMENT))
    valid_salary = F.when(F.col("salary") > 0, F.col("salary").cast("double"))
    lag_columns = {
        "from_department": lag_value(known_department),
        "old_pay": lag_value(valid_salary),
    }
    share = F.col("transfers") / F.sum("transfers").over(
        Window.partitionBy("from_department")
    )
    return (
        build_versions(changes, ["is_active", "department", "salary"], lag_columns)
        .filter(F.col("from_department") != known_department)
        .groupBy("from_department", F.col("department").alias("to_department"))
        .agg(
            F.count("*").alias("transfers"),
            F.count_distinct("employee_id").alias("employees"),
            F.avg(valid_salary / F.col("old_pay")).alias("avg_salary_ratio"),
        )
        .withColumn("share_of_exits", share)
        .select(
            "from_department",
            "to_department",
            "transfers",
            "employees",
            "share_of_exits",
            "avg_salary_ratio",
        )
    )


def get_employment_periods(changes: DataFrame) -> DataFrame:
    """Return continuous employment periods and the gap in days before each. Null ``is_active`` values are ignored."""
    is_active = F.col("is_active")
    was_active = F.col("was_active").eqNullSafe(True)
    updated_at = F.col("updated_at")
    versions = build_versions(
        changes,
        ["is_active", "department"],
        {"was_active": last_non_null_before(is_active)},
        {
            "spell_no": running_sum(F.when(is_active & ~was_active, 1).otherwise(0)),
            "last_exit": last_non_null(F.when(was_active & ~is_active, updated_at)),
        },
    )
    return (
        versions.filter("spell_no > 0")
        .groupBy("employee_id", "spell_no")
        .agg(
            F.min(updated_at).alias("started_at"),
            F.min(F.when(~is_active, updated_at)).alias("ended_at"),
            F.count_distinct(place()).alias("departments"),
            F.datediff(
                F.min(updated_at), F.max(F.when(is_active, F.col("last_exit")))
            ).alias("days_away"),
        )
    )
