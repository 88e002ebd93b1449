"""History jobs that run on the source tables in a data directory."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.functions.times import end_of_day
from rosterlake.history import feed, upkeep
from rosterlake.history.feed import EMPLOYEE_HISTORY
from rosterlake.ingest.runs import iter_runs
from rosterlake.marts.staging import stage_every_run
from rosterlake.operators.snapshot import (
    HistorySpec,
    HistoryTable,
    build_history_from_log,
    get_versions_as_of,
)
from rosterlake.session import run_concurrently
from rosterlake.sources.tables import REPORTING_TIME, read_table
from rosterlake.storage.scratch import materialize
from rosterlake.storage.warehouse import publish, create_scratch_table

EVENT_HISTORY = HistorySpec(keys=("user_id",), changed_at="ts", tracked=("event_type",))

VERSION_COLUMNS = (*EMPLOYEE_HISTORY.tracked, "updated_at", "valid_from", "valid_to")


def snapshot_merge_into_stored(
    spark: SparkSession, data_dir: str, run_time: datetime = REPORTING_TIME
) -> DataFrame:
    """Merge the feed's latest records into a copy of the stored history and report each version's merge action."""
    history_table = HistoryTable(
        create_scratch_table(spark, "snapshots", "snp_employees"), EMPLOYEE_HISTORY
    )
    stored_df = read_table(spark, data_dir, "stored_versions")
    current_df = feed.current_records(
        read_table(spark, data_dir, "employee_changes")
    ).select(*EMPLOYEE_HISTORY.columns)
    _, source_df = run_concurrently(
        spark,
        [
            partial(history_table.start_from, stored_df),
            partial(materialize, current_df),
        ],
    )
    history_table.snapshot(source_df, run_time)
    return history_table.read().select(
        "employee_id", "version_id", *VERSION_COLUMNS, "merge_action"
    )


def history_from_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the full SCD Type 2 history from the change feed."""
    history_df = feed.build_scd2_history(
        read_table(spark, data_dir, "employee_changes")
    )
    return publish(
        history_df, create_scratch_table(spark, "snapshots", "employee_history")
    )


def history_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = datetime(2023, 7, 1)
) -> DataFrame:
    """Return each employee's stored record as of the given timestamp."""
    as_of_df = get_versions_as_of(
        read_table(spark, data_dir, "stored_versions"),
        EMPLOYEE_HISTORY.keys,
        moment,
        ["version_id"],
    )
    return as_of_df.select(
        "employee_id", "version_id", *EMPLOYEE_HISTORY.tracked, "valid_from", "valid_to"
    )


def point_in_time_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a batch of point-in-time employee lookups against the change feed."""
    requests_df = read_table(spark, data_dir, "record_requests")
    return feed.lookup_versions_as_of(
        requests_df, read_table(spark, data_dir, "employee_changes")
    )


def history_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a field-level audit trail of employee changes, with timestamps and old and new values."""
    return feed.get_field_changes(read_table(spark, data_dir, "employee_changes"))


def history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a compacted history that merges contiguous versions with identical tracked values."""
    compacted_df = upkeep.compact(
        read_table(spark, data_dir, "stored_versions"), EMPLOYEE_HISTORY
    )
    return publish(
        compacted_df, create_scratch_table(spark, "snapshots", "compacted_history")
    )


def history_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the stored history for overlaps, gaps, empty intervals and multiple open versions."""
    return upkeep.find_integrity_violations(
        read_table(spark, data_dir, "stored_versions"), EMPLOYEE_HISTORY
    )


def history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the stored history in which no employee has overlapping versions."""
    repaired_df = upkeep.repair_history(
        read_table(spark, data_dir, "stored_versions"), EMPLOYEE_HISTORY
    )
    return publish(
        repaired_df, create_scratch_table(spark, "snapshots", "repaired_history")
    )


def generic_history_on_events(
    spark: SparkSession, data_dir: str, spec: HistorySpec = EVENT_HISTORY
) -> DataFrame:
    """Build SCD Type 2 history for ``events``, equivalent to daily snapshots of each user's latest event."""
    events_df = read_table(spark, data_dir, "events").select("event_id", *spec.columns)
    history_df = build_history_from_log(
        events_df,
        spec,
        tiebreaks=["event_id", *spec.tracked],
        run=F.to_date(spec.changed_at),
    )
    return history_df.select(*spec.keys, "valid_from", "valid_to", *spec.tracked)
