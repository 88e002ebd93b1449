"""Suggest data quality checks by profiling past runs.

Constraints that held in every past run become errors. Metrics that varied become warnings, with thresholds around their
historical range. Suggestions are rows for the configured suite and use only its built-in rule kinds.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
)

from rosterlake.functions.times import null_if_placeholder_date
from rosterlake.quality.checks import ERROR, WARN
from rosterlake.session import create_local_df, run_concurrently
from rosterlake.sources.tables import SCHEMAS
from rosterlake.storage.scratch import write_scratch

# Reference table for the suggested membership checks.
KNOWN_VALUES = "known_values"

# A string column is categorical (a closed set) if most rows have a repeated value and few introduce a new one.
MIN_REPEATED_FRACTION = 0.5
MAX_NEW_FRACTION = 0.02

# Trim this fraction from each tail when profiling dates, to exclude outliers such as mistyped years.
DATE_TAIL_FRACTION = 0.05
EPOCH = date(1970, 1, 1)

SIZE_TOLERANCE = 0.1
FRACTION_TOLERANCE_STDDEVS = 4
TAIL_FRACTION = 0.01


class RuleProposal(NamedTuple):
    """A proposed column-level or table-level rule with its supporting evidence."""

    kind: str
    severity: str
    args: Sequence
    evidence: str


@dataclass(frozen=True)
class Suggestions:
    """A ``suite`` with the ``quality_checks`` schema, and the ``KNOWN_VALUES`` table that some checks reference."""

    suite: DataFrame
    known_values: DataFrame


def suggest_checks(history_df: DataFrame, table: str) -> Suggestions:
    """Suggest checks for ``table`` by profiling its historical rows per ``run_date``."""
    spark = history_df.sparkSession
    fields = [field for field in history_df.schema if field.name != "run_date"]
    text_columns = [
        field.name for field in fields if isinstance(field.dataType, StringType)
    ]
    stats_df = history_df.groupBy("run_date").agg(
        F.count("*").alias("row_count"), *map(_field_stats, fields)
    )
    runs, values = run_concurrently(
        spark, [stats_df.collect, lambda: _count_values(history_df, text_columns)]
    )
    if not runs:
        return Suggestions(
            create_local_df(spark, [], SCHEMAS["quality_checks"]),
            values.select("column_name"),
        )

    text_profiles = _build_text_profiles(
        values, first_run=min(run.run_date for run in runs)
    )
    proposals = [(None, _propose_row_count_bounds(runs))]
    for field in fields:
        proposals += [
            (field.name, rule)
            for rule in _propose_field_rules(field, runs, text_profiles.get(field.name))
        ]
    check_rows = [
        (
            check_id,
            f"{column or 'table'}_{kind}",
            evidence,
            severity,
            table,
            column,
            kind,
            list(map(str, args)),
        )
        for check_id, (column, (kind, severity, args, evidence)) in enumerate(
            proposals, start=1
        )
    ]
    categorical = [
        column for column, profile in text_profiles.items() if profile.is_closed
    ]
    name = F.col("column_name")
    known_df = values.filter(name.isin(categorical)).select(
        name, *(F.when(name == c, F.col("value")).alias(c) for c in categorical)
    )
    return Suggestions(
        create_local_df(spark, check_rows, SCHEMAS["quality_checks"]), known_df
    )


def _field_stats(field: StructField) -> Column:
    column = F.col(field.name)
    metrics = [F.count_if(column.isNull()).alias("nulls")]
    if isinstance(field.dataType, BooleanType):
        metrics.append(F.count_if(~column).alias("falses"))
    if isinstance(field.dataType, NumericType):
        metrics.append(F.count_if(column < 0).alias("negatives"))
        metrics.append(
            F.percentile_approx(
                column.cast("double"), [TAIL_FRACTION, 1 - TAIL_FRACTION]
            ).alias("tails")
        )
    if isinstance(field.dataType, DateType | TimestampNTZType):
        days_ahead = F.datediff(null_if_placeholder_date(column), "run_date")
        metrics.append(
            F.percentile_approx(
                days_ahead, [DATE_TAIL_FRACTION, 1 - DATE_TAIL_FRACTION]
            ).alias("days_ahead")
        )
    return F.struct(*metrics).alias(field.name)


def _count_values(history_df: DataFrame, columns: list[str]) -> DataFrame:
    """Count rows per ``column_name`` and ``value``: in total, duplicated within a run, and in the value's first run."""
    value_map = F.map_from_arrays(F.lit(columns), F.array(*columns)).cast(
        "map<string,string>"
    )
    row_count = F.col("count")
    unpivoted_df = history_df.select(
        "run_date", F.explode(value_map).alias("column_name", "value")
    ).dropna()
    return write_scratch(
        unpivoted_df.groupBy(*unpivoted_df.columns)
        .count()
        .groupBy("column_name", "value")
        .agg(
            F.sum(row_count).alias("rows"),
            F.sum(F.when(row_count > 1, row_count).otherwise(0)).alias("shared_rows"),
            F.min("run_date").alias("first_run"),
            F.min_by(row_count, "run_date").alias("first_rows"),
        )
    ).rows


def _build_text_profiles(values: DataFrame, first_run: date) -> dict[str, Row]:
    """Return each string column's ``value_count``, duplicate flag ``repeats`` and categorical flag ``is_closed``."""
    total_rows = F.sum("rows")
    repeated_rows = F.sum("shared_rows")
    new_rows = F.sum(
        F.when(F.col("first_run") > first_run, F.col("first_rows")).otherwise(0)
    )
    profiles_df = values.groupBy("column_name").agg(
        F.count("*").alias("value_count"),
        (repeated_rows > 0).alias("repeats"),
        (
            (repeated_rows > MIN_REPEATED_FRACTION * total_rows)
            & (new_rows <= MAX_NEW_FRACTION * total_rows)
        ).alias("is_closed"),
    )
    return {profile.column_name: profile for profile in profiles_df.collect()}


def _propose_time_bounds(name: str, runs: list[Row]) -> Iterator[RuleProposal]:
    """Extend the trimmed date range back by its span, stopping short of the epoch, and forward by a tenth of it."""
    if ranges := [
        (run.run_date, *run[name].days_ahead) for run in runs if run[name].days_ahead
    ]:
        oldest = min(run_date + timedelta(low) for run_date, low, _ in ranges)
        span_days = max(min(high, 0) - low for _, low, high in ranges)
        floor = EPOCH + timedelta(1) if oldest > EPOCH else date.min
        min_date = date.fromordinal(
            max(oldest.toordinal() - max(span_days, 365), floor.toordinal())
        )
        max_days_ahead = max(0, *(high for *_, high in ranges)) + max(
            span_days // 10, 1
        )
        evidence = f"Nine in ten values of {name} lay between {oldest} and the time of their run."
        yield RuleProposal("plausible_time", WARN, [min_date, max_days_ahead], evidence)


def _propose_row_count_bounds(runs: list[Row]) -> RuleProposal:
    row_counts = [run.row_count for run in runs]
    bounds = [
        math.floor(min(row_counts) * (1 - SIZE_TOLERANCE)),
        math.ceil(max(row_counts) * (1 + SIZE_TOLERANCE)),
    ]
    return RuleProposal(
        "row_count_between",
        WARN,
        bounds,
        f"Past runs had {min(row_counts)} to {max(row_counts)} rows.",
    )


def _add_tolerance(fraction: float, runs: list[Row]) -> float:
    """Add a sampling-error margin that is wider for small tables and at least 25% of ``fraction``."""
    stddev = math.sqrt(fraction * (1 - fraction) / min(run.row_count for run in runs))
    return min(
        1.0,
        math.ceil(
            (fraction + max(FRACTION_TOLERANCE_STDDEVS * stddev, fraction / 4)) * 1e4
        )
        / 1e4,
    )


def _propose_field_rules(
    field: StructField, runs: list[Row], text_profile: Row | None
) -> Iterator[RuleProposal]:
    name = field.name

    def get_max_fraction(metric: str) -> float:
        return max(run[name][metric] / run.row_count for run in runs)

    if null_fraction := get_max_fraction("nulls"):
        evidence = f"At most {null_fraction:.2%} of a past run had no {name}."
        yield RuleProposal(
            "max_null_share", WARN, [_add_tolerance(null_fraction, runs)], evidence
        )
    else:
        yield RuleProposal(
            "not_null", ERROR, [], f"{name} was filled in every past run."
        )
    if text_profile and not text_profile.repeats:
        yield RuleProposal(
            "unique", ERROR, [], f"No past run had the same {name} twice."
        )
    elif text_profile and text_profile.is_closed:
        evidence = (
            f"Past runs kept to the same {text_profile.value_count} values of {name}."
        )
        yield RuleProposal("relationships", WARN, [KNOWN_VALUES, name], evidence)
    if isinstance(field.dataType, DateType | TimestampNTZType):
        yield from _propose_time_bounds(name, runs)
    if isinstance(field.dataType, BooleanType):
        false_fraction = get_max_fraction("falses")
        evidence = f"{name} was false in at most {false_fraction:.2%} of a run."
        yield RuleProposal(
            "max_false_share", WARN, [_add_tolerance(false_fraction, runs)], evidence
        )
    if isinstance(field.dataType, NumericType):
        if not get_max_fraction("negatives"):
            yield RuleProposal("non_negative", ERROR, [], f"{name} was never negative.")
        if percentiles := [
            percentile for run in runs for percentile in run[name].tails or []
        ]:
            rule_args = [
                min(percentiles),
                max(percentiles),
                _add_tolerance(2 * TAIL_FRACTION, runs),
            ]
            evidence = (
                f"About {1 - 2 * TAIL_FRACTION:.0%} of each past run lay in this range."
            )
            yield RuleProposal("mostly_between", WARN, rule_args, evidence)
