"""Deduplication to the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.functions.columns import ColumnOrName


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the top row for each key, sorted by ``order`` descending with nulls last.

    Spark plans this as a ``WindowGroupLimit`` on both sides of the shuffle, so each input task emits only its top
    row per key. Even a key with a third of all rows therefore reaches its reducer as one row per input task.
    """
    # Spark's fast prefix sort uses the first eight bytes of the first column. Most IDs share those; their hashes don't.
    window = Window.partitionBy(F.hash(*keys), *keys).orderBy(*map(F.desc, order))
    return (
        df.withColumn("_rank", F.row_number().over(window))
        .filter("_rank = 1")
        .drop("_rank")
    )


def last_write_wins_order(changed_at: str, *tiebreaks: str) -> list[ColumnOrName]:
    """Return the last-write-wins sort columns, treating a null timestamp as later than any other."""
    return [F.isnull(changed_at), changed_at, *tiebreaks]
