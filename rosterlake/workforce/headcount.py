"""Current, month-end and hire cohort headcount reports."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.functions.columns import stack_rows
from rosterlake.functions.times import (
    month_start,
    month_diff,
    timestamp_ntz_literal,
    years_of_service,
)
from rosterlake.marts.models import qualifies_for_fact
from rosterlake.marts.targets import TARGET_COLUMNS, deduplicate_targets
from rosterlake.operators.joins import Lookup
from rosterlake.workforce.months import (
    MonthRange,
    add_months,
    build_month_spans,
    sum_by_month,
)


def compare_plan_to_actual(current_df: DataFrame, targets: DataFrame) -> DataFrame:
    """Compare headcount and mean salary to plan for each department that has employees or a target."""
    target_lookup = Lookup.measure(deduplicate_targets(targets))
    return (
        target_lookup.join(
            current_df.filter(qualifies_for_fact()), ["department"], "left"
        )
        .groupBy("department")
        .agg(
            F.count("*").alias("headcount"),
            (F.sum("salary").cast("double") / F.count("*")).alias("avg_salary"),
            F.count_if(F.col("salary") >= F.col("target_avg_salary")).alias(
                "above_target"
            ),
        )
        .join(target_lookup.rows, "department", "full")
        .fillna({"headcount": 0, "above_target": 0})
        .select(
            "department", "headcount", "avg_salary", *TARGET_COLUMNS, "above_target"
        )
        .withColumn("headcount_gap", F.col("headcount") - F.col("target_headcount"))
        .withColumn("salary_ratio", F.try_divide("avg_salary", "target_avg_salary"))
    )


def compute_subtotals(current_df: DataFrame, as_of: datetime) -> DataFrame:
    """Aggregate headcount and salary over a cube of region, department and tenure.

    ``total_level`` is the grouping ID: a bitmask of the rolled-up dimensions, worth 4, 2 and 1 respectively.
    """
    dimensions = ("source_region", "department", "years_of_service")
    # Pre-aggregate to the finest grain, because the cube expands each input row eightfold.
    return (
        current_df.filter(qualifies_for_fact())
        .withColumn(
            "years_of_service",
            years_of_service("hire_date", timestamp_ntz_literal(as_of)),
        )
        .groupBy(*dimensions)
        .agg(F.count("*").alias("staff"), F.sum("salary").alias("salaries"))
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("total_level"),
            F.sum("staff").alias("headcount"),
            F.sum("salaries").alias("salary_sum"),
        )
        .select("total_level", *dimensions, "headcount", "salary_sum")
    )


def compute_month_end_headcount(changes: DataFrame, months: MonthRange) -> DataFrame:
    """Compute each department's active headcount and total salary at each month end."""
    active_spans = build_month_spans(
        changes, months, ["is_active", "department", "salary"]
    ).filter("is_active")
    return sum_by_month(
        active_spans,
        ["department"],
        headcount=F.lit(1),
        salary_sum=F.zeroifnull("salary"),
    )


def find_restatements(changes: DataFrame, months: MonthRange) -> DataFrame:
    """Find month-end headcounts that were restated by changes arriving after the month ended."""
    columns = ["is_active", "department"]
    is_final = F.col("is_final")
    final_spans = build_month_spans(changes, months, columns).withColumn(
        "is_final", F.lit(1)
    )
    reported_spans = build_month_spans(
        changes, months, columns, counts_from=F.greatest("updated_at", "received_at")
    )
    active_spans = final_spans.unionByName(
        reported_spans.withColumn("is_final", F.lit(0))
    ).filter("is_active")
    return (
        sum_by_month(
            active_spans,
            ["department"],
            reported_headcount=1 - is_final,
            final_headcount=is_final,
        )
        .withColumn(
            "restatement", F.col("final_headcount") - F.col("reported_headcount")
        )
        .filter("restatement != 0")
    )


def compute_cohort_retention(changes: DataFrame, months: MonthRange) -> DataFrame:
    """Compute monthly retention for each hire-month cohort. Rehired employees count as retained again.

    Each employee is assigned to a cohort by the hire date in their latest version.
    """
    # Bucket all later changes into one extra month, since they may still correct a hire date.
    end = F.lit(months.end)
    extended_months = MonthRange(months.first, add_months(months.end, 1))
    spans = build_month_spans(
        changes,
        extended_months,
        ["is_active", "hire_date"],
        F.least(F.to_date("updated_at"), end),
    )
    employee_window = Window.partitionBy("employee_id").orderBy("span_start")
    hire_date = F.last("hire_date").over(
        employee_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )
    # An employee's last span adds them to the cohort from the hire month on. Inactive spans subtract from retention.
    deltas = stack_rows(
        ["span_start", "span_end", "members", "present"],
        ["hired_month", F.when(F.col("span_end") > end, end), F.lit(1), F.lit(1)],
        [
            F.greatest("span_start", "hired_month"),
            F.when(~F.col("is_active"), F.least("span_end", end)),
            F.lit(0),
            F.lit(-1),
        ],
    )
    cohorts = (
        spans.withColumn("hired_month", month_start(hire_date))
        .filter(F.col("hired_month") >= months.first)
        .select("hired_month", deltas)
        .filter("span_start < span_end")
    )
    return sum_by_month(
        cohorts,
        ["hired_month"],
        cohort_size=F.col("members"),
        retained=F.col("present"),
    ).select(
        "hired_month",
        month_diff("hired_month", "month_start").alias("months_since"),
        "cohort_size",
        "retained",
        (F.col("retained") / F.col("cohort_size")).alias("retention_rate"),
    )
