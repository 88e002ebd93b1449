"""Streaming job entry points. Each streams a source table from a data directory until all available data is processed.

Jobs use a scratch warehouse by default. When rerun with the same warehouse, a job resumes from its checkpoint and
reads only newly added source files.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from rosterlake.sources.tables import (
    REPORTING_TIME,
    VALUE_FIELDS,
    read_table,
    stream_table,
)
from rosterlake.storage.warehouse import Warehouse
from rosterlake.streaming.changes import (
    StreamingFact,
    StreamingHeadcount,
    StreamingHistory,
    enrich_changes,
)
from rosterlake.streaming.ingest import StreamingLanding, StreamingRaw
from rosterlake.streaming.quality import StreamingAudit, StreamingQualityWindows


def stream_consolidate_raw(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert landed records into a raw table that holds the latest record per employee."""
    warehouse = warehouse or Warehouse.scratch(spark, "stream")
    raw = StreamingRaw(
        warehouse.table("live", "employees"),
        warehouse.table("quarantine", "unreadable_times"),
    )
    raw.follow(stream_table(spark, data_dir, "landed_employees"))
    return raw.read().select(
        "employee_id", "record_id", "run_date", *VALUE_FIELDS, "source_region"
    )


def stream_enrich_changes(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Deduplicate incoming changes and classify each salary against its department's target."""
    warehouse = warehouse or Warehouse.scratch(spark, "stream")
    output_table = warehouse.table("live", "enriched_changes")
    targets_df = read_table(spark, data_dir, "department_targets")
    enrich_changes(
        stream_table(spark, data_dir, "employee_changes"), targets_df, output_table
    )
    return output_table.read()


def stream_fact_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    as_of: datetime = REPORTING_TIME,
) -> DataFrame:
    """Apply upserts and deletes from the change stream to the active-employee fact table."""
    warehouse = warehouse or Warehouse.scratch(spark, "stream")
    fact = StreamingFact(warehouse.table("live", "fct_employees_active"))
    fact.follow(stream_table(spark, data_dir, "employee_changes"))
    return fact.read(as_of)


def stream_snapshot_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Maintain the SCD Type 2 history from the change stream, merging late-arriving changes in event-time order."""
    warehouse = warehouse or Warehouse.scratch(spark, "stream")
    history = StreamingHistory(warehouse.table("live", "employee_history"))
    history.follow(stream_table(spark, data_dir, "employee_changes"))
    return history.read()


def stream_headcount_monthly(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Incrementally update the headcount mart from the change stream as employees move between groups."""
    warehouse = warehouse or Warehouse.scratch(spark, "stream")
    fact = StreamingFact(warehouse.table("live", "counted_employees"))
    headcount = StreamingHeadcount(warehouse.table("live", "headcount"), fact)
    headcount.follow(stream_table(spark, data_dir, "employee_changes"))
    return headcount.table.read()


def stream_quality_windows(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Monitor the data quality of incoming changes per region in daily tumbling windows."""
    warehouse = warehouse or Warehouse.scratch(spark, "stream")
    windows = StreamingQualityWindows(warehouse.table("live", "quality_windows"))
    windows.follow(stream_table(spark, data_dir, "employee_changes"))
    return windows.read()


def stream_quality_audit(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Maintain one audit row per quality run as check results and retries arrive."""
    warehouse = warehouse or Warehouse.scratch(spark, "stream")
    suite_df = read_table(spark, data_dir, "quality_checks")
    audit = StreamingAudit(
        warehouse.table("live", "check_runs"),
        warehouse.table("live", "counted_results"),
        suite_df,
    )
    audit.follow(stream_table(spark, data_dir, "check_results"))
    return audit.read()
