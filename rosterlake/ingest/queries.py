"""Ingestion steps and reports that run on the source tables in a data directory."""

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.ingest import consolidation, extracts, layouts, validation
from rosterlake.ingest.extracts import LINEAGE_COLUMNS, RECORD_COLUMNS
from rosterlake.ingest.runs import iter_runs
from rosterlake.session import create_local_df, run_concurrently
from rosterlake.sources.deliveries import Delivery
from rosterlake.sources.tables import RECORD_FIELDS, VALUE_FIELDS, read_table
from rosterlake.storage.scratch import materialize
from rosterlake.storage.warehouse import Table, Warehouse, publish, create_scratch_table

log = logging.getLogger(__name__)

LOAD_REPORT_SCHEMA = """
    run_date date, load_mode string, existed_before boolean, rows_written bigint, rows_after bigint,
    employees_after bigint"""


def validate_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the structure of each delivered extract, logging failures and runs with no extract."""
    delivery = Delivery.from_tables(spark, data_dir)
    validation_df = validation.check_extracts(
        delivery.files, extracts.read_records(delivery)
    )
    results_df = materialize(validation_df.drop("unreadable_times"))
    validation.report_failures(delivery.files, results_df)
    metric_columns = ("row_count", "malformed_rows", "missing_columns", "null_ids")
    return results_df.select(
        "file_id", "run_date", "source_region", *metric_columns, "verdict", "run_ok"
    )


def union_extracts_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the valid extracts by column name into one table and report column coverage per run."""
    delivery = Delivery.from_tables(spark, data_dir)
    records_df = extracts.read_records(delivery)
    valid_files = [
        file
        for file in validation.collect_validation_results(delivery.files, records_df)
        if file.verdict == validation.OK
    ]
    extra_columns = extracts.resolve_extra_column_names(
        name for file in valid_files for name in file.header
    )
    records_df = validation.filter_valid_records(records_df, valid_files).select(
        *RECORD_COLUMNS
    )
    union_df = publish(
        extracts.with_extra_columns(records_df, extra_columns),
        create_scratch_table(spark, "landing", "united"),
    )
    headers = [(file.run_date, file.header, file.row_count) for file in valid_files]
    files_df = create_local_df(
        spark, headers, "run_date date, header array<string>, row_count bigint"
    )
    return layouts.compute_column_coverage(union_df, files_df, extra_columns)


def extract_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect header drift between each region's consecutive deliveries and report the affected lines."""
    return layouts.detect_header_drift(Delivery.from_tables(spark, data_dir))


def consolidate_last_write_wins(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Deduplicate each landed run to the latest record per employee, quarantining records with invalid timestamps."""
    landed_df = read_table(spark, data_dir, "landed_employees")
    quarantine_table = create_scratch_table(spark, "quarantine", "unreadable_times")
    if quarantined_count := quarantine_table.replace(
        consolidation.get_invalid_timestamp_records(landed_df).select(
            "run_date", "record_id", "updated_at"
        )
    ):
        log.warning(
            "%s record(s) with an unreadable updated_at are listed in %s.",
            quarantined_count,
            quarantine_table.folder.path,
        )
    latest_df = consolidation.consolidate(landed_df, strict=strict)
    return latest_df.select(
        "run_date", "employee_id", "record_id", *VALUE_FIELDS, *LINEAGE_COLUMNS
    )


def consolidation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows loaded, duplicates removed and regions present or missing for each run."""
    return consolidation.summarize_runs(read_table(spark, data_dir, "landed_employees"))


def cross_region_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List employees reported by multiple regions in one run, the selected region and how much the records differ."""
    return consolidation.find_region_conflicts(
        read_table(spark, data_dir, "landed_employees")
    )


def table_replace_and_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each landed run by overwriting one table and appending to another, reporting counts after each load."""
    runs = list(iter_runs(read_table(spark, data_dir, "landed_employees")))
    warehouse = Warehouse.scratch(spark, "loads")
    tables = {
        "replace": warehouse.table("loads", "latest_run"),
        "append": warehouse.table("loads", "all_runs"),
    }
    replace_reports, append_reports = run_concurrently(
        spark,
        [partial(_load_runs, runs, table, mode) for mode, table in tables.items()],
    )
    return reduce(
        DataFrame.union,
        replace_reports + append_reports,
        create_local_df(spark, [], LOAD_REPORT_SCHEMA),
    )


def _load_runs(
    runs: Sequence[tuple[date, DataFrame]], table: Table, mode: str
) -> list[DataFrame]:
    """Load the runs sequentially. Each report's counts come from the table version written by that load."""
    reports = []
    for run_date, run_df in runs:
        existed_before = table.exists()
        rows_written = (
            table.replace(run_df)
            if mode == "replace"
            else table.append(run_df, load_id=str(run_date))
        )
        load_columns = map(F.lit, (run_date, mode, existed_before, rows_written))
        reports.append(
            table.read().select(
                *load_columns, F.count("*"), F.count_distinct("employee_id")
            )
        )
    return reports
