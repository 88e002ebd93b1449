"""Pay reports: monthly payroll cost, salary percentiles, outliers and salary growth with tenure."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.functions.times import month_start
from rosterlake.history.feed import CHANGE_ORDER, filter_timestamped_changes
from rosterlake.marts.models import qualifies_for_fact
from rosterlake.operators.joins import lookup_join
from rosterlake.operators.medians import compute_exact_medians
from rosterlake.operators.periods import build_period_spans
from rosterlake.operators.skew import HotKeys
from rosterlake.storage.scratch import materialize
from rosterlake.workforce.months import MonthRange, explode_months

PAID_DAYS_PER_YEAR = 365
DAYS_PER_YEAR = 365.25
SALARY_PERCENTILES = (10, 25, 50, 75, 90)
PERCENTILE_ACCURACY = 2000


def compute_monthly_payroll(changes: DataFrame, months: MonthRange) -> DataFrame:
    """Compute paid days, employees paid, payroll cost and average headcount per month and department.

    Each day is paid according to the record in effect at end of day. Paid intervals are counted as whole months,
    minus the uncovered days in their first and last months. Intervals covering the same months can therefore be
    aggregated before exploding, which avoids a row per employee per month.
    """
    salary = F.col("salary")
    month = F.col("month_start")
    days_before_start = F.day("first_day") - 1
    days_after_end = F.datediff(F.last_day("last_day"), "last_day")
    interval_totals = (
        _get_paid_intervals(changes, months)
        .groupBy(
            "department",
            month_start("first_day").alias("first_month"),
            month_start("last_day").alias("last_month"),
        )
        .agg(
            F.struct(F.count("*").alias("days"), F.sum(salary).alias("pay")).alias(
                "daily"
            ),
            F.struct(
                F.sum(days_before_start).alias("days"),
                F.sum(salary * days_before_start).alias("pay"),
            ).alias("before"),
            F.struct(
                F.sum(days_after_end).alias("days"),
                F.sum(salary * days_after_end).alias("pay"),
            ).alias("after"),
            F.count_if("resumes_month").alias("resumed"),
        )
    )
    is_first_month = month == F.col("first_month")
    is_last_month = month == F.col("last_month")
    days_in_month = F.day(F.last_day(month))
    paid_days, salary_days = (
        F.col("daily")[measure] * days_in_month
        - F.when(is_first_month, F.col("before")[measure]).otherwise(0)
        - F.when(is_last_month, F.col("after")[measure]).otherwise(0)
        for measure in ("days", "pay")
    )
    return (
        interval_totals.withColumn(
            "month_start", explode_months("first_month", "last_month")
        )
        .groupBy("month_start", "department")
        .agg(
            F.sum(paid_days).alias("paid_days"),
            F.sum(
                F.col("daily.days")
                - F.when(is_first_month, F.col("resumed")).otherwise(0)
            ).alias("employees"),
            (F.sum(salary_days).cast("double") / PAID_DAYS_PER_YEAR).alias(
                "payroll_cost"
            ),
        )
        .withColumn("average_headcount", F.col("paid_days") / days_in_month)
    )


def _get_paid_intervals(changes: DataFrame, months: MonthRange) -> DataFrame:
    """Return each record's paid interval.

    ``resumes_month`` is true if the department already paid the employee earlier in the interval's first month.
    """
    columns = ["is_active", "department", "salary"]
    bounds = (months.first, months.end)
    spans = build_period_spans(
        filter_timestamped_changes(changes),
        ["employee_id"],
        CHANGE_ORDER,
        columns,
        F.to_date("updated_at"),
        bounds,
    )
    previous_last_day = F.lag("last_day").over(
        Window.partitionBy("employee_id", "department").orderBy("first_day")
    )
    return (
        spans.filter(qualifies_for_fact())
        .withColumns(
            {"first_day": F.col("span_start"), "last_day": F.date_sub("span_end", 1)}
        )
        .withColumn("resumes_month", previous_last_day >= month_start("first_day"))
    )


def compute_salary_percentiles(
    current_df: DataFrame, percentiles: Sequence[int] = SALARY_PERCENTILES
) -> DataFrame:
    """Estimate salary percentiles per department. Each is an actual salary with a rank error of at most 0.05%."""
    salaries = materialize(
        current_df.filter(qualifies_for_fact()).select("department", "salary")
    )
    salary = F.col("salary")
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = salaries.groupBy("department").agg(
        F.percentile_approx(
            salary.cast("double"), quantiles, PERCENTILE_ACCURACY
        ).alias("estimates")
    )
    # percentile_approx works on doubles, so a second pass recovers the exact salary behind each estimate.
    percentile_structs = (
        F.struct(
            F.lit(percentile).alias("percent_point"),
            F.count("*").alias("employees"),
            F.min(
                F.when(salary.cast("double") == F.col("estimates")[index], salary)
            ).alias("approx_salary"),
        )
        for index, percentile in enumerate(percentiles)
    )
    return (
        lookup_join(salaries, estimates, ["department"], "inner")
        .groupBy("department")
        .agg(F.array(*percentile_structs).alias("bands"))
        .select("department", F.inline("bands"))
    )


def find_salary_outliers(
    current_df: DataFrame, threshold: int = 6, min_peers: int = 5
) -> DataFrame:
    """Find active employees paid more than ``threshold`` median absolute deviations (MADs) from their peer median.

    Peers are grouped by department and region. The median and MAD are exact, and are compared as decimals.
    """
    peer_keys = ["department", "source_region"]
    salaries = materialize(
        current_df.filter("is_active AND salary IS NOT NULL").select(
            "employee_id", *peer_keys, "salary"
        )
    )
    hot_keys = HotKeys.find(salaries, peer_keys)
    medians = compute_exact_medians(salaries, peer_keys, "salary", hot_keys).filter(
        F.col("group_size") >= min_peers
    )
    signed_deviation = F.col("salary") - F.col("median")
    mad = F.col("spread")
    deviations = lookup_join(salaries, medians, peer_keys, "inner").withColumn(
        "deviation", F.abs(signed_deviation)
    )
    mad_df = compute_exact_medians(deviations, peer_keys, "deviation", hot_keys).select(
        *peer_keys, F.col("median").alias("spread")
    )
    return (
        lookup_join(deviations, mad_df.filter(mad > 0), peer_keys, "inner")
        .filter(F.col("deviation") > threshold * mad)
        .select(
            *salaries.columns,
            F.col("median").cast("double").alias("median_salary"),
            mad.cast("double").alias("mad"),
            (signed_deviation.cast("double") / mad.cast("double")).alias("score"),
        )
    )


def fit_tenure_regression(
    current_df: DataFrame, as_of: date, min_employees: int = 3
) -> DataFrame:
    """Fit a least-squares regression of log salary on years of tenure for each department."""
    log_salary = F.ln("salary")
    tenure = F.datediff(F.lit(as_of), "hire_date") / DAYS_PER_YEAR
    return (
        current_df.filter(
            F.col("is_active") & (F.col("salary") > 0) & (F.col("hire_date") <= as_of)
        )
        .groupBy("department")
        .agg(
            F.count("*").alias("employees"),
            F.regr_slope(log_salary, tenure).alias("slope"),
            F.regr_intercept(log_salary, tenure).alias("intercept"),
            F.when(
                F.min("salary") < F.max("salary"), F.regr_r2(log_salary, tenure)
            ).alias("r_squared"),
            (F.min("hire_date") < F.max("hire_date")).alias("tenures_differ"),
        )
        .filter((F.col("employees") >= min_employees) & F.col("tenures_differ"))
        .drop("tenures_differ")
    )
