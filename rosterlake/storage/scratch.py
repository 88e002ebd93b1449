"""Scratch storage shared by all executors. Data written here survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rosterlake.storage.folder import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


class ScratchResult(NamedTuple):
    """A DataFrame backed by scratch storage, and its row count."""

    rows: DataFrame
    row_count: int


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured scratch folder. Only local sessions fall back to a temporary folder."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rosterlake-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in scratch storage."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


def write_scratch(rows: DataFrame) -> ScratchResult:
    """Materialize ``rows`` as Parquet in scratch storage.

    This costs slightly more than :func:`materialize`, but enables column pruning and gives accurate size statistics.
    """
    spark = rows.sparkSession
    observation = Observation()
    path = new_scratch_path(spark, "rows")
    rows.observe(observation, F.count("*").alias("rows")).write.parquet(path)
    return ScratchResult(
        spark.read.schema(rows.schema).parquet(path), observation.get["rows"]
    )


@contextmanager
def temporary_scratch(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` in a new Parquet folder that is deleted when the ``with`` block exits."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "rows")
    # The write fails if the folder already exists, so the cleanup below only deletes data created here.
    rows.write.parquet(path, mode="errorifexists")
    try:
        yield spark.read.schema(rows.schema).parquet(path)
    finally:
        Folder(spark, path).remove()
