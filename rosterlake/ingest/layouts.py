"""Compare extract schemas: column coverage across regions in a run, and schema drift across a region's deliveries."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.functions.columns import stack_rows
from rosterlake.functions.text import concat_sorted
from rosterlake.ingest.extracts import find_extracts
from rosterlake.sources.deliveries import Delivery
from rosterlake.sources.tables import RECORD_FIELDS


def compute_column_coverage(
    unioned_df: DataFrame, files_df: DataFrame, extra_columns: Mapping[str, str]
) -> DataFrame:
    """Count the files containing each header column, and its non-null, null and distinct values, per run.

    ``files_df`` has the ``run_date``, ``header`` and ``row_count`` of each file in the union, and ``extra_columns``
    maps header names to the columns of ``unioned_df``.
    """
    column_mapping = {name: name for name in RECORD_FIELDS} | dict(extra_columns)
    unpivot_expr = stack_rows(
        ["column_name", "value"],
        *((F.lit(name), column) for name, column in column_mapping.items())
    )
    value_counts_df = (
        unioned_df.select("run_date", unpivot_expr)
        .filter("value IS NOT NULL")
        .groupBy("run_date", "column_name")
        .agg(
            F.count("*").alias("filled_rows"),
            F.count_distinct("value").alias("distinct_values"),
        )
    )
    file_counts_df = (
        files_df.withColumn(
            "run_rows", F.sum("row_count").over(Window.partitionBy("run_date"))
        )
        .withColumn("column_name", F.explode(F.array_distinct("header")))
        .groupBy("run_date", "run_rows", "column_name")
        .agg(F.count("*").alias("files_with_column"))
    )
    return (
        file_counts_df.join(value_counts_df, ["run_date", "column_name"], "left")
        .fillna(0)
        .select(
            "run_date",
            "column_name",
            F.col("column_name").isin(*RECORD_FIELDS).alias("is_required"),
            "files_with_column",
            "filled_rows",
            (F.col("run_rows") - F.col("filled_rows")).alias("null_rows"),
            "distinct_values",
        )
    )


def detect_header_drift(delivery: Delivery) -> DataFrame:
    """Return the extracts whose columns differ from the previous delivery with the same file name."""
    file_window = Window.partitionBy("file_name").orderBy("run_date", "file_id")
    names = F.array_distinct("header")
    old_names = F.col("old_names")
    line_counts_df = (
        delivery.lines.filter("record_text != ''").groupBy("file_id").count()
    )
    return (
        find_extracts(delivery.files)
        .withColumn("previous_file_id", F.lag("file_id").over(file_window))
        .withColumn("old_names", F.lag(names).over(file_window))
        .filter(names != old_names)
        .join(line_counts_df, "file_id", "left")
        .select(
            "file_id",
            "file_name",
            "run_date",
            "previous_file_id",
            concat_sorted(F.array_except(names, old_names)).alias("added_columns"),
            concat_sorted(F.array_except(old_names, names)).alias("dropped_columns"),
            (
                F.array_intersect(names, old_names)
                != F.array_intersect(old_names, names)
            ).alias("reordered"),
            F.zeroifnull("count").alias("affected_lines"),
        )
    )
