"""Run streaming queries with the ``availableNow`` trigger."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from rosterlake.storage.warehouse import Table


def process_available_batches(
    stream_df: DataFrame,
    table: Table,
    process_batch: Callable[[DataFrame, int], object],
    mode: str = "append",
) -> None:
    """Call ``process_batch`` with each unprocessed micro-batch and its ID, then stop.

    The checkpoint is stored in the directory of ``table`` to keep the two in sync. On restart, an interrupted
    batch is replayed with the same ID.
    """
    query = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", (table.folder / "checkpoint").path)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
