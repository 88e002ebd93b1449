"""Column profiling and run-over-run drift detection for landed extracts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.functions.cleaning import clean_field


def profile_text_columns(
    df: DataFrame, group_columns: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Profile string columns per group: null count, padding, exact cardinality, max length and most frequent value.

    All metrics are derived from value frequencies computed in a single scan.
    """
    value = F.col("value")
    frequency = F.col("frequency")
    is_padded = value.startswith(" ") | value.endswith(" ")
    return (
        df.unpivot(list(group_columns), list(columns), "column_name", "value")
        .groupBy(*group_columns, "column_name", "value")
        .agg(F.count("*").alias("frequency"))
        .groupBy(*group_columns, "column_name")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(F.when(value.isNull(), frequency).otherwise(0)).alias("null_rows"),
            F.sum(F.when(is_padded, frequency).otherwise(0)).alias("padded_rows"),
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).alias("max_length"),
            F.min_by(value, F.struct(value.isNull(), -frequency, value)).alias(
                "top_value"
            ),
            F.max(F.when(value.isNull(), 0).otherwise(frequency)).alias("top_rows"),
        )
    )


def compute_mix_drift(landed_df: DataFrame) -> DataFrame:
    """Compute the change in headcount and department distribution between each region's consecutive runs.

    ``drift`` is the total variation distance: the share of employees who would have to change department
    for the two distributions to match.
    """
    # The window runs on aggregated data, so each region's partition has only one row per run and department.
    run_window = Window.partitionBy("source_region").orderBy("run_date")
    shares_df = (
        landed_df.groupBy(
            "source_region", "run_date", clean_field("department").alias("department")
        )
        .agg(F.count_distinct("employee_id").alias("size"))
        .withColumn("run_no", F.dense_rank().over(run_window))
        .withColumn(
            "share", F.col("size") / F.sum("size").over(run_window.rangeBetween(0, 0))
        )
    )
    # Emit each run twice: as the current run in its own comparison (+1) and as the baseline in the next (-1).
    sign = F.col("sign")
    comparison_no = F.col("run_no") + (sign < 0).cast("int")
    department_deltas_df = (
        shares_df.withColumn("sign", F.explode(F.lit([1, -1])))
        .groupBy("source_region", comparison_no.alias("comparison_no"), "department")
        .agg(
            F.max(F.when(sign > 0, F.col("run_date"))).alias("new_run"),
            F.max(F.when(sign < 0, F.col("run_date"))).alias("old_run"),
            F.sum(sign * F.col("share")).alias("share_change"),
            F.sum(sign * F.col("size")).alias("size_change"),
        )
    )
    return (
        department_deltas_df.groupBy("source_region", "comparison_no")
        .agg(
            F.max("new_run").alias("run_date"),
            F.max("old_run").alias("previous_run"),
            F.least(F.sum(F.abs("share_change")) / 2, F.lit(1.0)).alias("drift"),
            F.count_if(F.isnull("old_run")).alias("new_departments"),
            F.count_if(F.isnull("new_run")).alias("lost_departments"),
            F.sum("size_change").alias("size_change"),
        )
        .dropna(subset=["run_date", "previous_run"])
        .drop("comparison_no")
    )
