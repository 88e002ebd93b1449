"""Approximate distinct counts for low-cost monitoring. Merging HyperLogLog sketches avoids shuffling raw values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# HyperLogLog with 2^14 registers has a standard error of about 0.8%.
SKETCH_PRECISION = 14


def estimate_key_cardinality(landed_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return non-null and approximate distinct counts per run and column.

    Totals across all runs have a null ``run_date``.
    """
    approx_distinct = F.least(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.sum("filled")
    )
    return (
        landed_df.unpivot("run_date", list(columns), "column_name", "value")
        .groupBy("run_date", "column_name")
        .agg(F.count("value").alias("filled"), _hll_sketch("value"))
        .groupingSets(
            [["run_date", "column_name"], ["column_name"]], "run_date", "column_name"
        )
        .agg(
            F.sum("filled").alias("filled_rows"),
            approx_distinct.alias("approx_distinct"),
        )
    )


def estimate_rolling_employees(
    changes_df: DataFrame, window_days: int = 30
) -> DataFrame:
    """Estimate distinct changed employees over the trailing ``window_days``, per region and day with changes."""
    window = (
        Window.partitionBy("source_region")
        .orderBy(F.unix_date("received_day"))
        .rangeBetween(1 - window_days, 0)
    )
    return (
        changes_df.groupBy(
            "source_region", F.to_date("received_at").alias("received_day")
        )
        .agg(F.count("*").alias("deliveries"), _hll_sketch("employee_id"))
        .withColumn(
            "approx_employees",
            F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window)),
        )
        .drop("sketch")
    )


def _hll_sketch(column: str) -> Column:
    # Hash the values first because hll_sketch_agg ignores empty strings.
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), SKETCH_PRECISION
    ).alias("sketch")
