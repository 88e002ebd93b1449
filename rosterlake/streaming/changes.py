"""Incrementally maintain the fact, headcount and history tables from the change stream."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.times import timestamp_ntz_literal, years_of_service
from rosterlake.history.feed import (
    CHANGE_ORDER,
    EMPLOYEE_HISTORY,
    FEED_HISTORY,
    current_records,
    filter_timestamped_changes,
    build_scd2_history,
)
from rosterlake.marts.models import FACT_FIELDS, qualifies_for_fact, with_hired_month
from rosterlake.marts.targets import salary_vs_target, deduplicate_targets
from rosterlake.operators.joins import lookup_join
from rosterlake.storage.scratch import materialize
from rosterlake.storage.warehouse import Table
from rosterlake.streaming.runner import process_available_batches
from rosterlake.streaming.sinks import LastWriteWinsTable, UpsertTable, append_new_rows


def enrich_changes(
    changes_df: DataFrame, targets_df: DataFrame, output_table: Table
) -> None:
    """Append deduplicated changes to ``output_table``, classifying each salary against its department's target.

    Changes are deduplicated against the output table itself, so redeliveries are dropped however late they arrive,
    without unbounded streaming state.
    """
    columns = ("change_id", "employee_id", "updated_at", "department", "salary")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        joined_df = lookup_join(
            batch_df.select(*columns).distinct(),
            deduplicate_targets(targets_df),
            ["department"],
            "left",
        )
        enriched_df = joined_df.select(
            *columns, "target_avg_salary", salary_vs_target().alias("salary_vs_target")
        )
        append_new_rows(output_table, enriched_df, "change_id")

    process_available_batches(changes_df, output_table, process_batch)


class StreamingFact:
    """Maintains the active-employee fact table with upserts and soft deletes.

    An employee who no longer qualifies gets a ``removed`` tombstone with the timestamp of that change. Without it,
    an older, late-arriving change would reinsert them.
    """

    def __init__(self, table: Table, salary_floor: int | Decimal = 0):
        self.table = table
        self.salary_floor = salary_floor
        self._employees = UpsertTable(
            table, ["employee_id"], CHANGE_ORDER, deletion_marker="removed"
        )

    def follow(self, changes_df: DataFrame) -> None:
        """Process all available batches from the change stream."""
        process_available_batches(
            changes_df, self.table, lambda batch_df, _: self.apply(batch_df)
        )

    def apply(self, batch_df: DataFrame) -> None:
        """Upsert one micro-batch atomically."""
        self._employees.upsert(self._records(batch_df))

    def effect_of(self, batch_df: DataFrame) -> DataFrame:
        """Return the before (``sign`` -1) and after (``sign`` 1) fact rows for a batch with one change per employee."""
        updates_df = self._records(batch_df)
        if not self.table.exists():
            return updates_df.withColumn("sign", F.lit(1)).filter("NOT removed")
        before_df = materialize(
            self._employees.read_matching(
                updates_df.select("employee_id"), ["employee_id"]
            )
        )
        after_df = self._employees.winners(
            updates_df.unionByName(before_df)
        ).withColumn("sign", F.lit(1))
        return after_df.unionByName(before_df.withColumn("sign", F.lit(-1))).filter(
            "NOT removed"
        )

    def read(self, as_of: datetime) -> DataFrame:
        """Return the active fact rows. Tenure is computed at read time so it doesn't go stale in unchanged rows."""
        tenure = years_of_service("hire_date", timestamp_ntz_literal(as_of))
        return (
            self._employees.read()
            .filter("NOT removed")
            .drop("removed")
            .withColumn("years_of_service", tenure)
        )

    def _records(self, batch_df: DataFrame) -> DataFrame:
        key_col, *value_cols = FACT_FIELDS
        is_removed = ~qualifies_for_fact(self.salary_floor).eqNullSafe(True)
        return filter_timestamped_changes(batch_df).select(
            key_col, "change_id", *value_cols, is_removed.alias("removed")
        )


class StreamingHeadcount:
    """Incrementally maintains the headcount of a :class:`StreamingFact` by hire month and department."""

    def __init__(self, table: Table, fact: StreamingFact):
        self.table = table
        self.fact = fact

    def follow(self, changes_df: DataFrame) -> None:
        """Apply the change stream to the headcount and its fact table."""
        process_available_batches(changes_df, self.table, self.apply)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply the batch's headcount deltas, then upsert the batch into the fact table.

        The batch ID is committed with the headcount, so a failure between the two writes can't cause double counting.
        """
        batch_df = materialize(current_records(batch_df))
        if self.table.version().notes.get("batch_id") != batch_id:
            deltas_df = with_hired_month(self.fact.effect_of(batch_df)).select(
                "hired_month", "department", "sign"
            )
            counts_df = deltas_df.withColumnRenamed("sign", "headcount")
            if self.table.exists():
                counts_df = counts_df.unionByName(self.table.read())
            totals_df = counts_df.groupBy("hired_month", "department").agg(
                F.sum("headcount").alias("headcount")
            )
            self.table.replace(
                totals_df.filter("headcount > 0"), notes={"batch_id": batch_id}
            )
        self.fact.apply(batch_df)


class StreamingHistory:
    """Maintains the SCD Type 2 history. A late change splits a validity interval; a correction replaces a version."""

    def __init__(self, table: Table):
        self.table = table
        self._versions = LastWriteWinsTable(table, ["employee_id", "valid_from"])

    def follow(self, changes_df: DataFrame) -> None:
        """Process all available batches from the change stream."""
        process_available_batches(
            changes_df, self.table, lambda batch_df, _: self.apply(batch_df)
        )

    def apply(self, batch_df: DataFrame) -> None:
        """Merge one micro-batch into the history atomically."""
        changes_df = filter_timestamped_changes(batch_df).select(*FEED_HISTORY.columns)
        if self.table.exists():
            changes_df = materialize(
                changes_df.unionByName(self._affected_by(changes_df))
            )
        self._versions.upsert(
            build_scd2_history(changes_df).drop("version_no", "is_current")
        )

    def read(self) -> DataFrame:
        """Return one row per employee version."""
        return self._versions.read().select(
            "employee_id", "valid_from", "valid_to", *EMPLOYEE_HISTORY.tracked
        )

    def _affected_by(self, changes_df: DataFrame) -> DataFrame:
        """Return stored versions that hadn't ended by the employee's earliest incoming change, as change records."""
        earliest_df = changes_df.groupBy("employee_id").agg(
            F.min("updated_at").alias("earliest")
        )
        return (
            self._versions.read_matching(earliest_df, ["employee_id"])
            .filter("valid_to IS NULL OR valid_to > earliest")
            .withColumnRenamed("valid_from", "updated_at")
            .select(*changes_df.columns)
        )
