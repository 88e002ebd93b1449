"""Corpus tables, each stored in the data directory as a Parquet file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from rosterlake.storage.folder import Folder

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Spark's minimum split size for file scans. Even a few megabytes of text take these operators seconds to process.
MIN_SCAN_BYTES = 4 * 1024**2


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, repartitioning it across all cores if it is too small to produce a scan task per core."""
    path = f"{data_dir}/{name}.parquet"
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.read.parquet(path)
    return (
        df.repartition(parallelism)
        if Folder(spark, path).size() < parallelism * MIN_SCAN_BYTES
        else df
    )
