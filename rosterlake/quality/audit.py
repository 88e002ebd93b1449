"""Audit trail: aggregate individual check results into reports per run, per week and per incident.

A null count is treated as zero. A suite check with no result in a run fails with ``NO_RESULT``, and results of
checks outside the suite are not counted.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.operators.joins import lookup_join
from rosterlake.operators.latest import get_latest_per_key
from rosterlake.operators.sequences import with_window_measures, running_sum
from rosterlake.operators.skew import HotKeys
from rosterlake.quality.checks import NO_RESULT, SUMMARY_HEADER, SUMMARY_LINE, WARN
from rosterlake.storage.warehouse import Table

AUDIT_COLUMNS = (
    "run_id",
    "generated_at",
    "total_checks",
    "passed",
    "blocking_failures",
    "warnings",
)

RESULT_KEYS = ("run_id", "check_id")
RESULT_ORDER = ("finished_at", "result_id")

EARLIER_RUNS_LOAD = "earlier_runs"


def get_final_results(results: DataFrame) -> DataFrame:
    """Return the latest result per run and check, so that a retry supersedes earlier attempts."""
    return get_latest_per_key(results, RESULT_KEYS, RESULT_ORDER)


def build_run_reports(final_results: DataFrame, suite: DataFrame) -> DataFrame:
    """Aggregate :func:`get_final_results` into one row per run, with ``AUDIT_COLUMNS`` and a ``missing_results`` count.

    Any check that didn't pass has failed, so failures are derived from the suite size without a run-check cross join.
    """
    is_warning = F.col("severity") == WARN
    passed = F.isnotnull("severity") & (F.zeroifnull("failing_rows") == 0)
    total_checks = suite.select(F.count("*")).scalar()
    warning_count = suite.select(F.count_if(is_warning)).scalar() - F.col(
        "passed_warn_checks"
    )
    return (
        lookup_join(
            final_results, suite.select("check_id", "severity"), ["check_id"], "left"
        )
        .groupBy("run_id")
        .agg(
            F.max("finished_at").alias("generated_at"),
            F.count("severity").alias("reported"),
            F.count_if(passed).alias("passed"),
            F.count_if(passed & is_warning).alias("passed_warn_checks"),
        )
        .withColumns({"total_checks": total_checks, "warnings": warning_count})
        .withColumn(
            "blocking_failures",
            F.col("total_checks") - F.col("passed") - F.col("warnings"),
        )
        .select(
            *AUDIT_COLUMNS,
            (F.col("total_checks") - F.col("reported")).alias("missing_results"),
        )
    )


def build_run_summaries(final_results: DataFrame, suite: DataFrame) -> DataFrame:
    """Build each run's ``summary`` text from :func:`get_final_results`, matching ``QualityReport.summary``.

    Each run's results are collected into a map bounded by the suite size, and each suite check is looked up in it.
    """
    ordered_suite = F.sort_array(
        F.collect_list(F.struct("check_id", "check_name", "description", "severity"))
    )
    runs = (
        lookup_join(
            final_results, suite.select("check_id", "severity"), ["check_id"], "left"
        )
        .withColumn(
            "outcome",
            F.when(
                F.isnotnull("severity"),
                F.struct("check_id", F.zeroifnull("failing_rows")),
            ),
        )
        .groupBy("run_id")
        .agg(F.map_from_entries(F.collect_list("outcome")).alias("outcomes"))
        .withColumn("checks", suite.select(ordered_suite).scalar())
    )

    def format_failure_line(check: Column) -> Column:
        failing_rows = F.coalesce(
            F.col("outcomes")[check["check_id"]], F.lit(NO_RESULT)
        )
        format_args = (
            F.upper(check["severity"]),
            check["check_name"],
            failing_rows,
            check["description"],
        )
        return F.when(failing_rows != 0, F.format_string(SUMMARY_LINE, *format_args))

    header = F.format_string(
        SUMMARY_HEADER, F.size("checks") - F.size("lines"), F.size("checks")
    )
    runs = runs.withColumn(
        "lines", F.array_compact(F.transform("checks", format_failure_line))
    )
    return runs.select("run_id", F.concat_ws("\n", header, "lines").alias("summary"))


def append_new_runs(audit_table: Table, reports: DataFrame) -> int:
    """Append an audit row for each run that this job hasn't already appended. Returns the number of rows appended.

    Rows migrated from an older audit table under ``EARLIER_RUNS_LOAD`` don't count as already appended.
    """
    new_runs_df = reports.select(*AUDIT_COLUMNS)
    if appended_parts := audit_table.version().parts_without(
        [f"load={EARLIER_RUNS_LOAD}"]
    ):
        new_runs_df = new_runs_df.join(
            audit_table.read(appended_parts), "run_id", "left_anti"
        )
    return audit_table.append(new_runs_df)


def compute_weekly_health(audit_df: DataFrame) -> DataFrame:
    """For each week with runs, return blocked and warned run counts and the weekly and rolling four-week pass rates."""
    order_cols = [
        "generated_at",
        "blocking_failures",
        "warnings",
        "passed",
        "total_checks",
    ]
    is_blocked = F.col("blocking_failures") > 0
    # This unpartitioned window processes only one row per week.
    window_4w = Window.orderBy(F.unix_date("week_start")).rangeBetween(-21, 0)
    return (
        get_latest_per_key(audit_df, ["run_id"], order_cols)
        .groupBy(F.trunc("generated_at", "week").alias("week_start"))
        .agg(
            F.count("*").alias("runs"),
            F.count_if(is_blocked).alias("blocked_runs"),
            F.count_if(~is_blocked & (F.col("warnings") > 0)).alias("warned_runs"),
            F.sum("passed").alias("passed"),
            F.sum("total_checks").alias("checks"),
        )
        .withColumn("pass_rate", F.try_divide("passed", "checks"))
        .withColumn(
            "pass_rate_4w",
            F.try_divide(
                F.sum("passed").over(window_4w), F.sum("checks").over(window_4w)
            ),
        )
        .drop("passed", "checks")
    )


def find_failure_streaks(
    results: DataFrame, suite: DataFrame, min_length: int = 2
) -> DataFrame:
    """Find streaks of at least ``min_length`` consecutive failures per check, and when the check recovered."""
    failed = F.zeroifnull("failing_rows") != 0
    is_pass = (~failed).cast("int")
    hot_keys = HotKeys.find(results, ["check_id"])
    pass_counts_df = with_window_measures(
        get_final_results(results),
        ["check_id"],
        RESULT_ORDER,
        {"passes": running_sum(is_pass)},
        hot=hot_keys,
    )
    measures = {
        "started_at": F.min("finished_at"),
        "failed_runs": F.count_if(failed),
        "peak_failing_rows": F.max(F.when(failed, F.col("failing_rows"))),
        "recovered_at": F.max(F.when(~failed, F.col("finished_at"))),
    }
    # Gaps and islands: a streak and the pass that ends it have the same number of preceding passes.
    streaks = (
        pass_counts_df.groupBy(
            "check_id", (F.col("passes") - is_pass).alias("passes_before")
        )
        .agg(
            F.min_by("run_id", F.struct(*RESULT_ORDER)).alias("first_run_id"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .filter(F.col("failed_runs") >= min_length)
    )
    streaks_with_names = lookup_join(
        streaks, suite.select("check_id", "check_name"), ["check_id"], "left"
    )
    return streaks_with_names.select(
        "check_id", "first_run_id", "check_name", *measures
    )
