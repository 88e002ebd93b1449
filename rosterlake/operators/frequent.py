"""Exact detection of frequent values (heavy hitters)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NUM_HASH_BUCKETS = 4096


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Return each ``column_name`` and non-null ``key_value`` found in at least ``min_share`` of rows, with its count.

    The first pass counts rows per hash bucket. A frequent value always falls in a frequent bucket, so the second pass
    only counts values in those few buckets. The result is exact and avoids shuffling the long tail of rare values.
    """
    unpivoted = df.unpivot([], list(columns), "column_name", "key_value")
    unpivoted = unpivoted.withColumn(
        "bucket", F.pmod(F.xxhash64("key_value"), F.lit(NUM_HASH_BUCKETS))
    )
    # At most NUM_HASH_BUCKETS rows per column, regardless of table size.
    heavy_buckets = (
        unpivoted.groupBy("column_name", "bucket")
        .agg(F.count("*").alias("bucket_rows"))
        .withColumn(
            "min_rows",
            F.sum("bucket_rows").over(Window.partitionBy("column_name")) * min_share,
        )
        .filter("bucket_rows >= min_rows")
    )
    return (
        unpivoted.filter("key_value IS NOT NULL")
        .join(F.broadcast(heavy_buckets), ["column_name", "bucket"])
        .groupBy("column_name", "key_value", "min_rows")
        .agg(F.count("*").alias("row_count"))
        .filter("row_count >= min_rows")
        .drop("min_rows")
    )
