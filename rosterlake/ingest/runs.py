"""Helpers for filtering and splitting landed records by daily run."""

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.storage.folder import Folder
from rosterlake.storage.scratch import new_scratch_path


def filter_latest_run(landed_df: DataFrame) -> DataFrame:
    """Return the records with the latest ``run_date``. Predicate pushdown lets the scan skip older runs."""
    return landed_df.filter(
        F.col("run_date") == landed_df.select(F.max("run_date")).scalar()
    )


def iter_runs(landed_df: DataFrame) -> Iterator[tuple[date, DataFrame]]:
    """Yield each run's date and rows, oldest first. The input is partitioned once so each run scans only its rows."""
    spark = landed_df.sparkSession
    path = new_scratch_path(landed_df.sparkSession, "runs")
    landed_df.withColumn("run", F.col("run_date")).write.partitionBy("run").parquet(
        path
    )
    for partition_dir in Folder(spark, path).matches("run=*"):
        yield date.fromisoformat(partition_dir.removeprefix("run=")), spark.read.schema(
            landed_df.schema
        ).parquet(f"{path}/{partition_dir}")
