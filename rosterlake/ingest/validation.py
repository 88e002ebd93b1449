"""File-level and record-level validation of extracts before landing."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from rosterlake.functions.cleaning import is_unparseable
from rosterlake.ingest.extracts import find_extracts
from rosterlake.sources.deliveries import EXTRACT_PREFIX, EXTRACT_SUFFIX

log = logging.getLogger(__name__)

OK = "ok"
NO_EXTRACT_MESSAGE = f"no file is named {EXTRACT_PREFIX}*{EXTRACT_SUFFIX}"


def check_extracts(files_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Return one row per extract with its ``verdict``, validation counts and, if it failed, the ``cause``.

    All files are validated in a single pass over their records, and only per-file counts are shuffled.
    """
    counts_df = records_df.groupBy("file_id").agg(
        F.count("*").alias("row_count"),
        F.count_if("malformed").alias("malformed_rows"),
        F.count_if(~F.col("malformed") & F.isnull("employee_id")).alias("null_ids"),
        F.count_if(is_unparseable("updated_at")).alias("unreadable_times"),
    )
    verdict = (
        F.when(F.col("malformed_rows") > 0, "malformed")
        .when(F.col("missing_columns") != "", "missing_columns")
        .when(F.col("row_count") == 0, "empty")
        .when(F.col("null_ids") > 0, "null_id")
        .otherwise(OK)
    )
    error_messages = {
        "malformed": F.format_string(
            "%s has %s malformed record(s)", "file_name", "malformed_rows"
        ),
        "missing_columns": F.format_string(
            "%s lacks the required column(s) %s", "file_name", "missing_columns"
        ),
        "empty": F.format_string("%s has no records", "file_name"),
        "null_id": F.format_string(
            "%s has %s record(s) without an employee_id", "file_name", "null_ids"
        ),
    }
    return (
        find_extracts(files_df)
        .join(counts_df, "file_id", "left")
        .fillna(0)
        .withColumn("verdict", verdict)
        .withColumn(
            "cause",
            F.coalesce(
                *(
                    F.when(F.col("verdict") == name, message)
                    for name, message in error_messages.items()
                )
            ),
        )
        .withColumn(
            "run_ok",
            F.bool_and(F.col("verdict") == OK).over(Window.partitionBy("run_date")),
        )
    )


def collect_validation_results(files_df: DataFrame, records_df: DataFrame) -> list[Row]:
    """Collect the validation results, sorted by run and file name. Only one row per file reaches the driver."""
    results = check_extracts(files_df, records_df).drop("run_ok").collect()
    return sorted(
        results, key=lambda file: (file.run_date, file.file_name, file.file_id)
    )


def filter_valid_records(records_df: DataFrame, results: Sequence[Row]) -> DataFrame:
    """Return the records from files that passed validation."""
    return records_df.filter(
        F.col("file_id").isin([file.file_id for file in results if file.verdict == OK])
    )


def get_run_rejection_reasons(results: Sequence[Row]) -> list[str]:
    """Return the reasons to reject a run given its validation results, or an empty list if it can be loaded."""
    if not results:
        return [NO_EXTRACT_MESSAGE]
    return [
        file.cause
        or f"{file.file_name} has {file.unreadable_times} unreadable updated_at value(s)"
        for file in results
        if file.cause or file.unreadable_times
    ]


def report_failures(
    files_df: DataFrame, results_df: DataFrame
) -> list[tuple[date, str]]:
    """Log and return failed extracts and runs with no extract, sorted by run."""
    runs_df = (
        files_df.select("run_date").distinct().join(results_df, "run_date", "left")
    )
    failed_df = runs_df.filter(~F.col("verdict").eqNullSafe(OK)).select(
        "run_date", "cause"
    )
    failures = sorted(
        (run_date, cause or NO_EXTRACT_MESSAGE)
        for run_date, cause in failed_df.collect()
    )
    for run_date, cause in failures:
        log.warning("Run %s: %s.", run_date, cause)
    return failures


def with_rejection_reason(records_df: DataFrame) -> DataFrame:
    """Add a ``reason`` column with each record's first failed check, or null if the record is valid."""
    reason = (
        F.when(F.col("missing_columns") != "", "missing_columns")
        .when(F.col("malformed"), "malformed")
        .when(F.isnull("employee_id"), "null_id")
        .when(is_unparseable("updated_at"), "bad_updated_at")
    )
    # The explode blocks pushdown of filters on reason, which would otherwise split each line many times.
    return records_df.withColumn("reason", F.explode(F.array(reason)))
