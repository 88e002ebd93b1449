"""Streaming ingestion of extracts into the landing and raw tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.ingest.consolidation import (
    get_invalid_timestamp_records,
    parse_updated_at,
)
from rosterlake.ingest.landing import Landing
from rosterlake.ingest.validation import OK
from rosterlake.operators.incremental import upsert
from rosterlake.session import create_local_df, run_concurrently
from rosterlake.sources.deliveries import Delivery, FolderDeliverySource
from rosterlake.storage.warehouse import Table
from rosterlake.streaming.runner import process_available_batches
from rosterlake.streaming.sinks import UpsertTable, append_new_rows

VALIDATION_RESULT_SCHEMA = """
    file_id bigint, run_date date, file_name string, source_region string, arrived_at timestamp_ntz, verdict string,
    cause string"""


class StreamingLanding:
    """Ingests each valid extract once. ``verdicts`` stores each extract's validation result and rejection reason."""

    def __init__(self, landing: Landing, validation_table: Table):
        self.landing = landing
        self.verdicts = validation_table

    def follow(self, files_df: DataFrame, lines_df: DataFrame) -> None:
        """Ingest extracts from the ``files_df`` stream. A file's lines must all be in ``lines_df`` when it appears."""

        def ingest_batch(batch_df: DataFrame, _: int) -> None:
            self.land(
                Delivery(batch_df, lines_df).only(
                    file_id for [file_id] in batch_df.select("file_id").collect()
                )
            )

        process_available_batches(files_df, self.verdicts, ingest_batch)

    def follow_folders(self, deliveries_dir: str) -> None:
        """Ingest extracts in ``<deliveries_dir>/<yyyy-MM-dd>/`` that are new or modified since their last validation.

        Files must be moved in atomically, and multipart extracts are skipped until their completion marker exists.
        Validation results act as the checkpoint, because Spark's file source never reprocesses a path it has seen.
        """
        spark = self.verdicts.spark
        validation_table = self.verdicts
        processed_files = (
            validation_table.read().collect() if validation_table.exists() else []
        )
        arrival_times = {
            file.file_id: file.asDict().get("arrived_at") for file in processed_files
        }
        pending_extracts = [
            extract
            for extracts in FolderDeliverySource(spark, deliveries_dir)
            .extracts()
            .values()
            for extract in extracts
            if extract.is_complete
            and arrival_times.get(extract.file_id) != extract.arrived_at
        ]
        if pending_extracts:
            self.land(Delivery.from_files(spark, pending_extracts))

    def land(self, delivery: Delivery) -> None:
        """Ingest a delivery's extracts and upsert their validation results. A rerun overwrites both."""
        validation_results = [
            (
                file.file_id,
                file.run_date,
                file.file_name,
                file.source_region,
                file.arrived_at,
                file.verdict,
                file.cause,
            )
            for file in (arrival.file for arrival in self.landing.land(delivery))
        ]
        upsert(
            self.verdicts,
            create_local_df(
                self.verdicts.spark, validation_results, VALIDATION_RESULT_SCHEMA
            ).coalesce(1),
            ["file_id"],
        )

    def report(self) -> DataFrame:
        """Return each received extract's ingestion status, with its row and employee counts in the landing table."""
        counts_df = (
            self.landing.read()
            .groupBy("file_id")
            .agg(
                F.count("*").alias("landed_rows"),
                F.count_distinct("employee_id").alias("employees"),
            )
        )
        is_landed = (F.col("verdict") == OK).alias("landed")
        files_df = self.verdicts.read().select(
            "file_id", "run_date", "source_region", is_landed
        )
        return files_df.join(counts_df, "file_id", "left").fillna(0)


class StreamingRaw:
    """Maintains the latest landed record per employee, ordered by run date, with last-write-wins within a run.

    Records with an unparseable ``updated_at`` are routed to ``quarantine``. Employees are never deleted.
    """

    def __init__(self, table: Table, quarantine: Table):
        self.table = table
        self.quarantine = quarantine
        order = ["run_date", "updated_at IS NULL", "updated_at", "record_id"]
        self._employees = UpsertTable(table, ["employee_id"], order)

    def follow(self, landed_df: DataFrame) -> None:
        """Process all available batches from the stream of landed records."""
        process_available_batches(
            landed_df, self.table, lambda batch_df, _: self.apply(batch_df)
        )

    def apply(self, batch_df: DataFrame) -> None:
        """Write one micro-batch to the raw and quarantine tables."""
        writes = [
            lambda: self._employees.upsert(parse_updated_at(batch_df)),
            lambda: append_new_rows(
                self.quarantine, get_invalid_timestamp_records(batch_df), "record_id"
            ),
        ]
        run_concurrently(batch_df.sparkSession, writes)

    def read(self) -> DataFrame:
        """Return the latest record for each employee."""
        return self._employees.read()
