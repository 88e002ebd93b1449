"""Staging layer: clean and cast raw records, producing one output row per input row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.errors import TransformError
from rosterlake.functions.cleaning import CLEANING_SQL, is_unparseable
from rosterlake.functions.columns import quoted
from rosterlake.ingest.consolidation import consolidate
from rosterlake.ingest.runs import filter_latest_run
from rosterlake.storage.warehouse import Table

# updated_at is already parsed during consolidation.
STAGED_COLUMNS = [
    f"{sql} AS {name}"
    for name, sql in (CLEANING_SQL | {"updated_at": "updated_at"}).items()
]
FIELDS_TO_CAST = ("hire_date", "is_active", "salary")


def stage_records(
    raw_df: DataFrame, keep: Sequence[str] = (), strict: bool = False
) -> DataFrame:
    """Clean consolidated records, passing through the extra columns in ``keep``.

    Unparseable values become null, or raise ``TransformError`` if ``strict`` is set.
    """
    if strict:
        counts = raw_df.select(
            *(
                F.count_if(is_unparseable(field)).alias(field)
                for field in FIELDS_TO_CAST
            )
        ).first()
        if failures := {
            field: count for field, count in counts.asDict().items() if count
        }:
            raise TransformError(f"Staging met unreadable values: {failures}.")
    return raw_df.selectExpr(*map(quoted, keep), *STAGED_COLUMNS)


def build_staging_query(raw_table: Table) -> str:
    """Return the SQL for the staging view, which selects from the raw table's catalog view."""
    return f"SELECT {', '.join(STAGED_COLUMNS)} FROM {quoted(raw_table.schema)}.{quoted(raw_table.name)}"


def consolidate_latest_run(landed: DataFrame, strict: bool = False) -> DataFrame:
    """Consolidate the latest landed run into the rows of the raw table."""
    return consolidate(filter_latest_run(landed), ["employee_id"], strict=strict)


def stage_latest_run(landed: DataFrame, strict: bool = False) -> DataFrame:
    """Return one cleaned record per employee in the latest landed run."""
    return stage_records(consolidate_latest_run(landed, strict), strict=strict)


def stage_every_run(landed: DataFrame) -> DataFrame:
    """Return one cleaned record per ``run_date`` and employee. Filters on ``run_date`` still push down to the scan."""
    return stage_records(consolidate(landed), keep=["run_date"])
