"""Quality checks, audit reports and monitoring queries over the source tables in a data directory."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.functions.times import years_of_service
from rosterlake.history.feed import current_records, filter_timestamped_changes
from rosterlake.marts import models, staging
from rosterlake.marts.queries import stage_employees
from rosterlake.operators.frequent import find_frequent_values
from rosterlake.quality import audit, estimates, failures, profiles
from rosterlake.quality.checks import Check, QualityReport, RetryPolicy, run_checks
from rosterlake.quality.configured import RuleKinds, run_configured_checks
from rosterlake.quality.declared import ROW_KEYS, build_model_tests, results_to_df
from rosterlake.quality.gate import run_audited_checks, run_gate
from rosterlake.quality.suggestions import KNOWN_VALUES, suggest_checks
from rosterlake.quality.suites import FACT_SQL_CHECKS, build_order_tests
from rosterlake.session import create_local_df, run_concurrently
from rosterlake.sources.tables import (
    FEED_START,
    RECORD_FIELDS,
    REPORTING_TIME,
    read_table,
)
from rosterlake.storage.scratch import materialize, write_scratch
from rosterlake.storage.warehouse import Warehouse, publish, create_scratch_table

CHECKABLE_TABLES = ("stored_fact", "employee_changes", "department_targets")
AUDITED_SCHEMA = """
    check_id bigint, check_name string, severity string, answered_on int, failing_rows bigint, passed boolean,
    blocking boolean"""


def declared_tests(
    spark: SparkSession, data_dir: str, run_time: datetime = REPORTING_TIME
) -> DataFrame:
    """Run the build-time tests on the models of the latest landed run, without publishing anything."""
    report = run_checks(
        spark,
        build_model_tests(run_time.date()),
        _build_latest_run_models(spark, data_dir, run_time),
    )
    return results_to_df(spark, report.results)


def declared_test_failures(
    spark: SparkSession, data_dir: str, run_time: datetime = REPORTING_TIME
) -> DataFrame:
    """List the rows and values that fail each build-time test, such as employees with a future hire date."""
    tables = _build_latest_run_models(spark, data_dir, run_time)
    return failures.build_findings(
        spark,
        run_checks(spark, build_model_tests(run_time.date()), tables),
        tables,
        ROW_KEYS,
    )


def quality_gate(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = REPORTING_TIME,
    enforce: bool = False,
) -> DataFrame:
    """Run the gate on ``stored_fact`` and append its audit row. Blocking failures raise only if ``enforce`` is set."""
    fact_df = read_table(spark, data_dir, "stored_fact")
    fact_df = fact_df.withColumn(
        "years_of_service", years_of_service("hire_date", "loaded_at")
    )
    targets_df = read_table(spark, data_dir, "department_targets")
    dim_df = materialize(
        models.build_department_dimension(
            stage_employees(spark, data_dir), targets_df, as_of
        )
    )
    marts = {
        "fact": fact_df,
        "dim": dim_df,
        "headcount": models.build_monthly_headcount(fact_df, as_of),
    }
    audit_table = create_scratch_table(spark, "quality", "check_runs")
    return _report_to_df(
        spark,
        run_gate(
            marts, audit_table, f"gate_{as_of.isoformat()}", as_of, enforce=enforce
        ),
    )


def configured_checks_run(
    spark: SparkSession,
    data_dir: str,
    own_kinds: RuleKinds | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Run the suite configured in ``quality_checks``, continuing if a check can't be executed.

    If ``warehouse`` is given, checks can also reference its tables and ``stg_employees``, as suggested checks do.
    """
    tables = _read_checkable_tables(spark, data_dir)
    if warehouse:
        tables |= {table.name: table.read() for table in warehouse.tables()}
        tables["stg_employees"] = materialize(stage_employees(spark, data_dir))
    return run_configured_checks(
        read_table(spark, data_dir, "quality_checks"), tables, own_kinds
    )


def audited_checks_run(
    spark: SparkSession,
    data_dir: str,
    checks: Mapping[int, Check],
    retries: RetryPolicy,
    enforce: bool = False,
) -> DataFrame:
    """Run ``checks``, keyed by ID, with retries and auditing. ``answered_on`` is the attempt that returned a result.

    The audit row is written after all retries. Blocking failures raise after that, and only if ``enforce`` is set.
    """
    tables = _read_checkable_tables(spark, data_dir)
    audit_table = create_scratch_table(spark, "quality", "check_runs")
    run_id = f"suite_{REPORTING_TIME.isoformat()}"
    report = run_audited_checks(
        list(checks.values()), tables, audit_table, run_id, REPORTING_TIME, retries
    )
    if enforce:
        report.enforce()
    result_rows = [
        (
            check_id,
            check.name,
            check.severity,
            result.answered_on,
            result.failing_rows,
            result.passed,
            result.blocks,
        )
        for (check_id, check), result in zip(
            checks.items(), report.results, strict=True
        )
    ]
    return create_local_df(spark, result_rows, AUDITED_SCHEMA)


def custom_sql_checks(
    spark: SparkSession, data_dir: str, checks: Sequence[Check] = FACT_SQL_CHECKS
) -> DataFrame:
    """Run user-defined SQL checks against ``stored_fact``."""
    return _report_to_df(
        spark,
        run_checks(
            spark, checks, {"stored_fact": read_table(spark, data_dir, "stored_fact")}
        ),
    )


def generic_tests_on_orders(
    spark: SparkSession, data_dir: str, today: date = date(2001, 1, 1)
) -> DataFrame:
    """Run the generic tests on the orders dataset, covering a composite key and foreign keys between large tables."""
    tests = build_order_tests(today)
    tables = {
        name: read_table(spark, data_dir, name)
        for name in {test.table for test in tests}
    }
    results = run_checks(spark, tests, tables).results
    result_rows = [
        (result.check.name, result.failing_rows, result.passed) for result in results
    ]
    return create_local_df(
        spark, result_rows, "test_name string, failing_rows bigint, passed boolean"
    )


def quarantine_failing_rows(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Publish the latest records that pass the row-level tests, and quarantine and return the rest."""
    warehouse = Warehouse.scratch(spark, "row_tests")
    target = warehouse.table("marts", "employees")
    quarantine = warehouse.table("quarantine", "employees")
    latest_df = current_records(read_table(spark, data_dir, "employee_changes"))
    failures.publish_or_quarantine(
        latest_df, failures.build_record_tests(as_of.date()), target, quarantine
    )
    return quarantine.read().select(
        "employee_id", "change_id", "hire_date", "salary", "failed_tests"
    )


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate employee IDs and emails in ``stored_fact``, and whether their rows conflict."""
    return failures.find_duplicate_keys(
        read_table(spark, data_dir, "stored_fact"), ["employee_id", "email"]
    )


def orphan_department_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report departments in ``stored_fact`` that would be missing from the department dimension."""
    return failures.find_orphan_departments(
        read_table(spark, data_dir, "stored_fact"), stage_employees(spark, data_dir)
    )


def quality_report_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate check results into one report per run. Checks with no result count as failed."""
    reports_df = audit.build_run_reports(
        *_read_final_results_and_suite(spark, data_dir)
    )
    return reports_df.withColumn("gate_open", F.col("blocking_failures") == 0)


def quality_summary_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a human-readable summary of each run for logs and alerts."""
    return audit.build_run_summaries(*_read_final_results_and_suite(spark, data_dir))


def audit_append_runs(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append one row per reported run to a copy of the audit table, and return the updated copy.

    Idempotent: rerunning against the same ``warehouse`` appends only new runs.
    """
    audit_table = (warehouse or Warehouse.scratch(spark, "audit")).table(
        "quality", "check_runs"
    )
    audit_table.append(
        read_table(spark, data_dir, "check_runs"), audit.EARLIER_RUNS_LOAD
    )
    audit.append_new_runs(
        audit_table,
        audit.build_run_reports(*_read_final_results_and_suite(spark, data_dir)),
    )
    return audit_table.read()


def quality_health_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the audit table into weekly platform health metrics."""
    return audit.compute_weekly_health(read_table(spark, data_dir, "check_runs"))


def check_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive failures per check, with their size and recovery time."""
    results_df = read_table(spark, data_dir, "check_results")
    return audit.find_failure_streaks(
        results_df, read_table(spark, data_dir, "quality_checks")
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field of each landed extract."""
    landed_df = read_table(spark, data_dir, "landed_employees")
    return profiles.profile_text_columns(
        landed_df, ["run_date", "source_region"], RECORD_FIELDS
    )


def department_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each region's headcount and department distribution since its previous run."""
    return profiles.compute_mix_drift(read_table(spark, data_dir, "landed_employees"))


def approx_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct IDs and emails per run and overall, to detect duplicate or missing employees early."""
    return estimates.estimate_key_cardinality(
        read_table(spark, data_dir, "landed_employees"), ["employee_id", "email"]
    )


def approx_rolling_changed_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct changed employees over a rolling 30-day window, to size incremental loads."""
    return estimates.estimate_rolling_employees(
        read_table(spark, data_dir, "employee_changes")
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find hot keys in the landed extracts, such as placeholder IDs and shared mailboxes."""
    landed_df = read_table(spark, data_dir, "landed_employees")
    hot_keys_df = find_frequent_values(
        landed_df, ["employee_id", "email", "department"], min_share
    )
    return hot_keys_df.withColumnRenamed("row_count", "approx_rows")


def suggest_quality_checks(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Suggest staging checks from earlier runs and evaluate them using the latest run as a holdout.

    Reference values for membership checks are stored in ``warehouse``. ``in_suite`` indicates whether the
    configured suite already has a check with the same table, column and rule kind.
    """
    landed_df = read_table(spark, data_dir, "landed_employees")
    staged_df = staging.stage_every_run(landed_df).drop("employee_sk")
    is_latest = F.col("run_date") == landed_df.select(F.max("run_date")).first()[0]
    prior_df, latest_df = run_concurrently(
        spark,
        [
            partial(materialize, staged_df.filter(predicate))
            for predicate in (~is_latest, is_latest)
        ],
    )
    suggestions = suggest_checks(prior_df, "stg_employees")
    warehouse = warehouse or Warehouse.scratch(spark, "suggestions")
    known_values_df = publish(
        suggestions.known_values, warehouse.table("quality", KNOWN_VALUES)
    )
    results_df = run_configured_checks(
        suggestions.suite, {"stg_employees": latest_df, KNOWN_VALUES: known_values_df}
    ).select(
        "check_id",
        F.col("failing_rows").alias("failing_on_latest_run"),
        F.col("passed").alias("holds_on_latest_run"),
    )
    join_keys = ["target_table", "target_column", "rule_kind"]
    configured_df = (
        read_table(spark, data_dir, "quality_checks")
        .select(*join_keys, F.lit(True).alias("in_suite"))
        .distinct()
    )
    evaluated_df = suggestions.suite.join(results_df, "check_id")
    join_conditions = [
        evaluated_df[key].eqNullSafe(configured_df[key]) for key in join_keys
    ]
    return evaluated_df.join(configured_df, join_conditions, "left").select(
        evaluated_df["*"], F.isnotnull("in_suite").alias("in_suite")
    )


def _read_checkable_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in CHECKABLE_TABLES}


def _build_latest_run_models(
    spark: SparkSession, data_dir: str, run_time: datetime
) -> dict[str, DataFrame]:
    raw_df = staging.consolidate_latest_run(
        read_table(spark, data_dir, "landed_employees")
    )
    raw_df = write_scratch(raw_df.select(*RECORD_FIELDS)).rows
    staged_df = staging.stage_records(raw_df)
    targets_df = read_table(spark, data_dir, "department_targets")
    enriched_df = models.enrich_employees(staged_df, targets_df)
    fact_df = models.build_active_fact(enriched_df, run_time)
    return {
        "raw": raw_df,
        "targets": targets_df,
        "staging": staged_df,
        "enriched": enriched_df,
        "dim": models.build_department_dimension(staged_df, targets_df, run_time),
        "fact": fact_df,
        "headcount": models.build_monthly_headcount(fact_df, run_time),
        "history": filter_timestamped_changes(staged_df),
    }


def _read_final_results_and_suite(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    results_df = read_table(spark, data_dir, "check_results")
    return audit.get_final_results(results_df), read_table(
        spark, data_dir, "quality_checks"
    )


def _report_to_df(spark: SparkSession, report: QualityReport) -> DataFrame:
    result_rows = [
        (
            check_no,
            result.check.name,
            result.check.severity,
            result.failing_rows,
            result.passed,
        )
        for check_no, result in enumerate(report.results, start=1)
    ]
    return create_local_df(
        spark,
        result_rows,
        "check_no int, check_name string, severity string, failing_rows bigint, passed boolean",
    )
