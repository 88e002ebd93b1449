"""Data quality monitoring over streams of changes and check results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.times import seconds_between
from rosterlake.quality.audit import RESULT_KEYS, RESULT_ORDER, build_run_reports
from rosterlake.quality.timeliness import LATE_AFTER_SECONDS
from rosterlake.storage.warehouse import Table
from rosterlake.streaming.runner import process_available_batches
from rosterlake.streaming.sinks import LastWriteWinsTable, UpsertTable


def aggregate_daily_windows(changes_df: DataFrame) -> DataFrame:
    """Count received records and quality violations per region and arrival day, for streaming or batch input."""
    metrics = {
        "deliveries": F.count("*"),
        "null_values": F.count_if(
            F.isnull("email") | F.isnull("updated_at") | F.isnull("is_active")
        ),
        "negative_salaries": F.count_if(F.col("salary") < 0),
        "future_hires": F.count_if(F.col("hire_date") > F.to_date("received_at")),
        "late_rows": F.count_if(
            seconds_between("updated_at", "received_at") > LATE_AFTER_SECONDS
        ),
    }
    return (
        changes_df.groupBy("source_region", F.window("received_at", "1 day"))
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .select("source_region", F.col("window.start").alias("window_start"), *metrics)
        .withColumn(
            "passed",
            F.greatest("null_values", "negative_salaries", "future_hires") == 0,
        )
    )


class StreamingQualityWindows:
    """Persists :func:`aggregate_daily_windows`. State is one row per region and day, so no eviction is needed."""

    def __init__(self, table: Table):
        self.table = table
        # Window counts increase monotonically, so the row with the most deliveries is the latest.
        self._windows = UpsertTable(
            table, ["source_region", "window_start"], ["deliveries"]
        )

    def follow(self, changes_df: DataFrame) -> None:
        """Upsert the windows updated by each micro-batch."""
        process_available_batches(
            aggregate_daily_windows(changes_df),
            self.table,
            lambda batch_df, _: self._windows.upsert(batch_df),
            mode="update",
        )

    def read(self) -> DataFrame:
        """Return one row per region and day."""
        return self._windows.read()


class StreamingAudit:
    """Maintains one audit row per quality run from the deduplicated check results, stored in a separate table."""

    def __init__(self, table: Table, results_table: Table, suite_df: DataFrame):
        self.table = table
        self.suite = suite_df
        self._runs = LastWriteWinsTable(table, ["run_id"])
        self._results = UpsertTable(results_table, RESULT_KEYS, RESULT_ORDER)

    def follow(self, results_df: DataFrame) -> None:
        """Process all available batches from the stream of check results."""
        process_available_batches(
            results_df, self.table, lambda batch_df, _: self.apply(batch_df)
        )

    def apply(self, batch_df: DataFrame) -> None:
        """Upsert a batch of check results and rebuild the reports for the affected runs."""
        self._results.upsert(batch_df)
        run_results_df = self._results.read_matching(
            batch_df.select("run_id").distinct(), ["run_id"]
        )
        self._runs.upsert(build_run_reports(run_results_df, self.suite))

    def read(self) -> DataFrame:
        """Return each run's result counts, number of ``reported`` checks and ``complete`` flag."""
        missing_count = F.col("missing_results")
        progress_cols = (F.col("total_checks") - missing_count).alias("reported"), (
            missing_count == 0
        ).alias("complete")
        return self._runs.read().select(
            "run_id", *progress_cols, "passed", "blocking_failures", "warnings"
        )
