"""Last-write-wins deduplication of landed records by employee, with run summaries and conflict reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.errors import IngestionError
from rosterlake.functions.cleaning import clean_field, is_unparseable
from rosterlake.functions.text import concat_sorted
from rosterlake.operators.joins import lookup_join
from rosterlake.operators.latest import get_latest_per_key, last_write_wins_order

RUN_KEYS = ("run_date", "employee_id")


def get_invalid_timestamp_records(landed_df: DataFrame) -> DataFrame:
    """Return the records excluded from consolidation because ``updated_at`` is non-null but unparseable."""
    return landed_df.filter(is_unparseable("updated_at"))


def parse_updated_at(landed_df: DataFrame) -> DataFrame:
    """Parse ``updated_at`` as a timestamp, dropping records where it is non-null but unparseable."""
    return landed_df.filter(~is_unparseable("updated_at")).withColumn(
        "updated_at", clean_field("updated_at")
    )


def consolidate(
    landed_df: DataFrame,
    keys: Sequence[str] = RUN_KEYS,
    tiebreaks: Sequence[str] = ("record_id",),
    strict: bool = False,
) -> DataFrame:
    """Return the latest full record per key by ``updated_at``. Nulls rank as latest, and ``tiebreaks`` resolve ties.

    Records with an unparseable timestamp are dropped (see :func:`get_invalid_timestamp_records`), or fail the run
    if ``strict`` is set.
    """
    if strict and (invalid_count := get_invalid_timestamp_records(landed_df).count()):
        raise IngestionError(
            f"{invalid_count} record(s) have an unreadable updated_at."
        )
    return get_latest_per_key(
        parse_updated_at(landed_df),
        keys,
        last_write_wins_order("updated_at", *tiebreaks),
    )


def summarize_runs(landed_df: DataFrame) -> DataFrame:
    """Count the rows read, rejected, loaded and deduplicated in each run.

    Also list the run's regions and any regions from the previous run that are now missing.
    """
    counts_df = (
        landed_df.select(
            "run_date",
            F.when(~is_unparseable("updated_at"), F.col("employee_id")).alias(
                "usable_id"
            ),
        )
        .groupBy("run_date")
        .agg(
            F.count("*").alias("rows_read"),
            F.count_if(F.isnull("usable_id")).alias("rows_rejected"),
            F.count_distinct("usable_id").alias("rows_loaded"),
            (F.count("usable_id") - F.count_distinct("usable_id")).alias(
                "rows_deduplicated"
            ),
        )
    )
    regions_df = (
        landed_df.select("run_date", "source_region")
        .distinct()
        .groupBy("run_date")
        .agg(F.collect_set("source_region").alias("present"))
    )
    # The unpartitioned window is safe because its input has only one row per run.
    previous_regions = F.coalesce(
        F.lag("present").over(Window.orderBy("run_date")), F.array()
    )
    return counts_df.join(regions_df, "run_date").select(
        *counts_df.columns,
        concat_sorted("present").alias("regions"),
        concat_sorted(F.array_except(previous_regions, "present")).alias(
            "missing_regions"
        ),
    )


def find_region_conflicts(landed_df: DataFrame) -> DataFrame:
    """Find employees reported by multiple regions in the same run.

    Report the winning region, whether a tiebreaker decided it, and the distinct department and email counts.
    """
    # Few ids appear in multiple regions. Find them using only the key and region columns, then process just their rows.
    conflict_keys_df = (
        landed_df.select(*RUN_KEYS, "source_region")
        .distinct()
        .groupBy(*RUN_KEYS)
        .count()
        .filter("count > 1")
    )
    duplicates_df = parse_updated_at(
        lookup_join(landed_df, conflict_keys_df, RUN_KEYS, "left_semi")
    )
    distinct_counts_df = duplicates_df.groupBy(*RUN_KEYS).agg(
        F.count_distinct(clean_field("department")).alias("department_count"),
        F.count_distinct(clean_field("email")).alias("email_count"),
    )
    last_write = F.max(
        F.struct(
            F.struct(*last_write_wins_order("updated_at")).alias("time"),
            "record_id",
            "source_region",
        )
    )
    latest = F.get("last_writes", 0)
    second_latest = F.get("last_writes", 1)
    return (
        duplicates_df.groupBy(*RUN_KEYS, "source_region")
        .agg(F.count("*").alias("copies"), last_write.alias("last_write"))
        .groupBy(*RUN_KEYS)
        .agg(
            F.sum("copies").alias("row_count"),
            F.sort_array(F.collect_list("last_write"), asc=False).alias("last_writes"),
        )
        .filter(second_latest.isNotNull())
        .select(
            *RUN_KEYS,
            "row_count",
            concat_sorted("last_writes.source_region").alias("regions"),
            latest["source_region"].alias("winning_region"),
            (latest["time"] == second_latest["time"]).alias("decided_by_tie"),
        )
        .join(distinct_counts_df, list(RUN_KEYS))
    )
