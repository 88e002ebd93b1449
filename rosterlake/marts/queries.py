"""Staging, mart and merge queries that run against the source tables in a data directory."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.functions.times import end_of_day
from rosterlake.history.feed import current_records
from rosterlake.ingest.runs import iter_runs
from rosterlake.marts import load_policy, models, staging, staging_reports
from rosterlake.marts.targets import audit_targets, build_target_lookup
from rosterlake.sources.tables import REPORTING_TIME, read_table
from rosterlake.sources.targets import read_targets_csv
from rosterlake.storage.warehouse import Table, publish, create_scratch_table


def stage_employees(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return one cleaned, typed record per employee in the latest run, with a surrogate key."""
    return staging.stage_latest_run(
        read_table(spark, data_dir, "landed_employees"), strict
    )


def stage_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every landed value that staging can't parse, so it can be fixed in the regional source system."""
    return staging_reports.find_cast_failures(
        read_table(spark, data_dir, "landed_employees")
    )


def surrogate_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employees with unstable surrogate keys, distinguishing new email addresses from formatting changes."""
    return staging_reports.find_key_drift(
        read_table(spark, data_dir, "landed_employees")
    )


def run_over_run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive inserts, updates and deletes from successive full extracts, even where ``updated_at`` is unchanged."""
    return staging_reports.diff_consecutive_runs(
        read_table(spark, data_dir, "landed_employees")
    )


def load_and_audit_targets(
    spark: SparkSession, data_dir: str, targets_csv: str
) -> DataFrame:
    """Overwrite the stored targets from a CSV file and audit them against the staged employees."""
    targets = publish(
        read_targets_csv(spark, targets_csv),
        create_scratch_table(spark, "seed", "department_targets"),
    )
    return audit_targets(targets, stage_employees(spark, data_dir))


def enrich_salary_vs_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join staged employees to their department's planning targets and classify each salary."""
    return models.enrich_employees(
        stage_employees(spark, data_dir),
        read_table(spark, data_dir, "department_targets"),
    )


def dim_departments(
    spark: SparkSession, data_dir: str, run_time: datetime = REPORTING_TIME
) -> DataFrame:
    """Rebuild the department dimension from staging."""
    targets = read_table(spark, data_dir, "department_targets")
    dimension = models.build_department_dimension(
        stage_employees(spark, data_dir), targets, run_time
    )
    return publish(dimension, create_scratch_table(spark, "marts", "dim_departments"))


def headcount_monthly(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = REPORTING_TIME,
    salary_floor: int | Decimal = 0,
) -> DataFrame:
    """Rebuild the mart of active headcount by hire month and department."""
    employees = stage_employees(spark, data_dir).filter(
        models.qualifies_for_fact(salary_floor)
    )
    table = create_scratch_table(spark, "marts", "fct_employee_headcount_monthly")
    return publish(models.build_monthly_headcount(employees, run_time), table)


def load_reconciliation(
    spark: SparkSession, data_dir: str, salary_floor: int | Decimal = 0
) -> DataFrame:
    """Count the landed records that qualify for the fact table and those excluded, by run, region and reason."""
    return load_policy.reconcile_runs(
        read_table(spark, data_dir, "landed_employees"), salary_floor
    )


def salary_floor_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the active employees each candidate salary floor would exclude from the fact table, by department."""
    return load_policy.compute_floor_impact(
        current_records(read_table(spark, data_dir, "employee_changes"))
    )


def late_changes_below_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the changes that a daily load with a strict, table-wide high-water mark would silently skip."""
    return load_policy.find_changes_below_watermark(
        read_table(spark, data_dir, "employee_changes")
    )


def _create_scratch_fact_table(spark: SparkSession) -> Table:
    return create_scratch_table(spark, "marts", "fct_employees_active")


def _copy_stored_fact(spark: SparkSession, data_dir: str) -> Table:
    table = _create_scratch_fact_table(spark)
    table.replace(read_table(spark, data_dir, "stored_fact"))
    return table
