"""As-of (point-in-time) join: match each row to the row of another table that was in effect at its timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.operators.sequences import with_window_measures, last_non_null


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_order: tuple[str, str],
    right_order: tuple[str, str],
) -> DataFrame:
    """Left-join each row to the latest right row with the same join keys at or before its timestamp.

    ``left_order`` and ``right_order`` are (time column, id column) pairs. Left ids must be unique and non-null.
    Timestamp ties between right rows go to the highest id. Null keys and timestamps never match.

    Both sides are unioned into one timeline per key, and right rows are forward-filled. The work is linear,
    whereas a range join would pair every left row of a hot key with every right row.
    """
    left_timeline = _to_timeline(left, keys, left_order, "_left")
    right_timeline = _to_timeline(
        right.dropna(subset=[*keys, right_order[0]]), keys, right_order, "_right"
    )
    forward_filled = with_window_measures(
        left_timeline.unionByName(right_timeline, allowMissingColumns=True),
        keys,
        # Right rows have a null left id, so they sort before left rows with the same timestamp.
        ["_time", "_left_id"],
        {"_match": last_non_null("_right")},
        tiebreaks=["_right_id"],
    )
    return forward_filled.filter("_left_id IS NOT NULL").select(
        *keys, "_left.*", "_match.*"
    )


def _to_timeline(
    df: DataFrame, keys: Sequence[str], order_by: tuple[str, str], side: str
) -> DataFrame:
    time_col, id_col = order_by
    values = F.struct(*(column for column in df.columns if column not in keys))
    return df.select(
        *keys,
        F.col(time_col).alias("_time"),
        F.col(id_col).alias(f"{side}_id"),
        values.alias(side),
    )
