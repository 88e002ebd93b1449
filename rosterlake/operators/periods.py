"""Period-end state per key, by day or month."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.operators.latest import get_latest_per_key


def build_period_spans(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    period: Column,
    covered: tuple[date, date] | tuple[int, int],
) -> DataFrame:
    """Return the ``values`` in effect at the end of each period, as spans of ``[span_start, span_end)``.

    A row applies from its ``period`` onward, and a key's latest applicable row by ``order`` is the one in effect.
    ``covered`` is a half-open range of periods; rows before it are assigned to the first period.

    Rows are deduplicated to one per key and period before the shuffle, so each key's window is bounded by the
    number of periods, regardless of how many rows the key has.
    """
    start, end = map(F.lit, covered)
    period_rows = df.filter(period < end).select(
        *keys, *order, *values, F.greatest(period, start).alias("span_start")
    )
    window = Window.partitionBy(*keys).orderBy("span_start")
    spans = get_latest_per_key(period_rows, [*keys, "span_start"], order).withColumns(
        {
            "span_end": F.coalesce(F.lead("span_start").over(window), end),
            "_in_force": F.max(F.struct(*order, *values)).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        }
    )
    return spans.select(
        *keys, "span_start", "span_end", *(f"_in_force.{name}" for name in values)
    )
