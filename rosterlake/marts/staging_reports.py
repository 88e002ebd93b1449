"""Data quality reports on landed records: cast failures, surrogate key drift and changes between runs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.functions.cleaning import (
    KEY_NULL_MARKER,
    TYPED_FIELDS,
    clean_field,
    is_unparseable,
)
from rosterlake.functions.columns import stack_rows
from rosterlake.functions.text import concat_matching_names
from rosterlake.marts.staging import stage_every_run
from rosterlake.operators.joins import lookup_join
from rosterlake.operators.sequences import lead_value, with_window_measures, lag_value
from rosterlake.operators.skew import HotKeys
from rosterlake.sources.tables import VALUE_FIELDS


def find_cast_failures(landed: DataFrame) -> DataFrame:
    """Return one row per landed value that staging can't parse, with the record's lineage."""
    failures = (
        (F.lit(field), F.when(is_unparseable(field), F.col(field)))
        for field in TYPED_FIELDS
    )
    unpivoted = stack_rows(["column_name", "raw_value"], *failures)
    return landed.select(
        "record_id", unpivoted, "run_date", "source_file", "employee_id"
    ).filter("raw_value IS NOT NULL")


def find_key_drift(landed: DataFrame) -> DataFrame:
    """Return the surrogate keys of employees with more than one, flagging keys that differ only by email formatting."""
    # Aggregate by the hash inputs first, so each key is hashed once rather than once per run.
    keys = (
        landed.groupBy(
            "employee_id", F.coalesce("email", F.lit(KEY_NULL_MARKER)).alias("email")
        )
        .agg(
            F.count("*").alias("row_count"),
            F.min("run_date").alias("first_run"),
            F.max("run_date").alias("last_run"),
            F.count("email").alias("with_email"),
        )
        .withColumn("employee_sk", clean_field("employee_sk"))
        .withColumn("address", F.when(F.col("with_email") > 0, clean_field("email")))
    )
    # Sorting by normalized address makes variants of the same email adjacent.
    neighbours = {
        "before": lag_value(F.struct("address")),
        "after": lead_value(F.struct("address")),
    }
    spelling_only = F.coalesce(
        F.col("address").isin(F.col("before.address"), F.col("after.address")),
        F.lit(False),
    )
    hot_keys = HotKeys.find(landed, ["employee_id"])
    return (
        with_window_measures(
            keys, ["employee_id"], ["address", "employee_sk"], neighbours, hot=hot_keys
        )
        .filter("before IS NOT NULL OR after IS NOT NULL")
        .withColumn("spelling_only", spelling_only)
        .select(
            "employee_id",
            "employee_sk",
            "row_count",
            "first_run",
            "last_run",
            "spelling_only",
        )
    )


def diff_consecutive_runs(landed: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive staged runs.

    ``reverted`` means ``updated_at`` moved backwards; ``silent`` means values changed but ``updated_at`` did not.
    """
    # Staging yields one row per employee and run, so both windows are bounded by the number of runs.
    run_window = Window.orderBy("run_date")
    employee_window = Window.partitionBy("employee_id").orderBy("run_date")
    run_calendar = (
        landed.select("run_date")
        .distinct()
        .withColumns(
            {
                "previous_run": F.lag("run_date").over(run_window),
                "next_run": F.lead("run_date").over(run_window),
            }
        )
    )
    records = stage_every_run(landed).withColumns(
        {
            "old": F.lag(F.struct("run_date", *VALUE_FIELDS)).over(employee_window),
            "seen_next": F.lead("run_date").over(employee_window),
        }
    )
    old = F.col("old")
    in_previous_run = old["run_date"].eqNullSafe(F.col("previous_run"))
    changed_columns = concat_matching_names(
        {
            name: in_previous_run & ~old[name].eqNullSafe(F.col(name))
            for name in VALUE_FIELDS
        }
    )
    change_kind = (
        F.when(F.isnull("previous_run"), None)
        .when(~in_previous_run, "inserted")
        .when(F.col("updated_at") > old["updated_at"], "updated")
        .when(F.col("updated_at") < old["updated_at"], "reverted")
        .when(F.col("differing") != "", "silent")
    )
    changes = stack_rows(
        ["run_date", "employee_id", "change_kind", "changed_columns"],
        ["run_date", "employee_id", change_kind, "differing"],
        [
            "next_run",
            "employee_id",
            F.when(~F.equal_null("seen_next", "next_run"), "deleted"),
            F.lit(""),
        ],
    )
    return (
        lookup_join(records, run_calendar, ["run_date"], "inner")
        .withColumn("differing", changed_columns)
        .select(changes)
        .filter("change_kind IS NOT NULL")
    )
