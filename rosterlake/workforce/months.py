"""Helpers for reporting month ranges and month-end employee state."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.columns import ColumnOrName
from rosterlake.functions.times import month_start
from rosterlake.history.feed import CHANGE_ORDER, filter_timestamped_changes
from rosterlake.operators.periods import build_period_spans


def add_months(month: date, num_months: int) -> date:
    """Return the first day of the month that is ``num_months`` after ``month``."""
    year, month_index = divmod(month.year * 12 + month.month - 1 + num_months, 12)
    return date(year, month_index + 1, 1)


@dataclass(frozen=True)
class MonthRange:
    """A range of whole months from ``first`` (inclusive) to ``end`` (exclusive). Both must be month starts."""

    first: date
    end: date

    def __post_init__(self):
        if self.first.day != 1 or self.end.day != 1 or self.first >= self.end:
            raise ValueError(
                f"{self.first} to {self.end} is not a range of whole months."
            )


def build_month_spans(
    changes: DataFrame,
    months: MonthRange,
    columns: Sequence[str],
    counts_from: ColumnOrName = "updated_at",
) -> DataFrame:
    """Return each employee's month-end values of ``columns`` as ``[span_start, span_end)`` spans.

    A change takes effect in the month of its ``counts_from`` timestamp.
    """
    bounds = (months.first, months.end)
    return build_period_spans(
        filter_timestamped_changes(changes),
        ["employee_id"],
        CHANGE_ORDER,
        columns,
        month_start(counts_from),
        bounds,
    )


def explode_months(first_month: ColumnOrName, last_month: ColumnOrName) -> Column:
    """Generate one row per month start from ``first_month`` to ``last_month``, inclusive."""
    return F.explode(F.sequence(first_month, last_month, F.expr("INTERVAL 1 MONTH")))


def sum_by_month(
    spans: DataFrame, group_columns: Sequence[str], **measures: Column
) -> DataFrame:
    """Sum each measure by ``month_start`` and group, over the spans that cover the month.

    Spans with the same bounds are aggregated before exploding, which avoids a row per employee per month.
    """
    return (
        spans.groupBy(*group_columns, "span_start", "span_end")
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .withColumn(
            "month_start", explode_months("span_start", F.add_months("span_end", -1))
        )
        .groupBy("month_start", *group_columns)
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
