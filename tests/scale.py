"""Helpers for exercising large-scale code paths on small data and inspecting query plans and job metrics."""

import io
import uuid
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager, redirect_stdout

from pyspark.sql import DataFrame, SparkSession

from rosterlake.operators.joins import MAX_BROADCAST_BYTES_SETTING
from rosterlake.operators.skew import MIN_HOT_ROWS_SETTING


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def simulate_large_scale(spark: SparkSession) -> AbstractContextManager:
    """Treat keys exceeding the average rows per task as hot, and every lookup as too large to broadcast."""
    return configured(spark, {MIN_HOT_ROWS_SETTING: 2, MAX_BROADCAST_BYTES_SETTING: 0})


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@contextmanager
def counted_rows(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter that is populated on exit with the ``read`` and ``shuffled`` row counts of the block's jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    row_counts = Counter()
    sc.setJobGroup(job_group, "")
    try:
        yield row_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    for stage_id in {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }:
        stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
        row_counts.update(
            read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords()
        )
