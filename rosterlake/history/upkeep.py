"""Audit, repair and compact stored history. Versions are ordered by ``valid_from``, then ``version_id``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.operators import sequences
from rosterlake.operators.sequences import with_window_measures
from rosterlake.operators.snapshot import HistorySpec

VERSION_ORDER = ("valid_from", "version_id")


def find_integrity_violations(history_df: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return one row per version and violation: ``empty_interval``, ``overlap``, ``gap`` or ``extra_open``.

    Empty intervals cover no time, so they are excluded from the other checks. A valid history returns no rows.
    """
    intervals_df = history_df.select("version_id", *spec.keys, "valid_from", "valid_to")
    empty_intervals_df = intervals_df.filter("valid_to <= valid_from").withColumn(
        "finding", F.lit("empty_interval")
    )

    start = F.col("valid_from")
    is_open = F.isnull("valid_to")
    covered_until = F.col("covered_until")
    window_measures = {
        "covered_until": sequences.earlier_max("valid_to"),
        "open_before": sequences.earlier_max(is_open),
        "open_after": sequences.later_max(is_open),
    }
    violations = F.array(
        F.when(F.col("open_before") | (start < covered_until), "overlap").when(
            start > covered_until, "gap"
        ),
        F.when(is_open & F.col("open_after"), "extra_open"),
    )
    sequence_violations_df = (
        with_window_measures(
            intervals_df.filter(is_open | (start < F.col("valid_to"))),
            spec.keys,
            VERSION_ORDER,
            window_measures,
        )
        .select(*intervals_df.columns, F.explode(violations).alias("finding"))
        .filter("finding IS NOT NULL")
    )
    return empty_intervals_df.unionByName(sequence_violations_df).select(
        "version_id", "finding", *spec.keys, "valid_from", "valid_to"
    )


def repair_history(history_df: DataFrame, spec: HistorySpec) -> DataFrame:
    """Fix empty intervals, overlaps and extra open versions so a point-in-time join matches at most one version.

    Versions with the same key and ``valid_from`` are deduplicated, keeping the highest ``version_id``. Each
    ``valid_to`` is capped at the next version's start, and ``was_shortened`` flags the rows this changed. Gaps are
    preserved because they may be real absences.
    """
    nonempty_intervals_df = history_df.filter(
        "valid_to IS NULL OR valid_to > valid_from"
    )
    window_measures = {"next_start": sequences.lead_value("valid_from")}
    valid_to = F.least("valid_to", "next_start")
    return (
        with_window_measures(
            nonempty_intervals_df,
            spec.keys,
            ["valid_from"],
            window_measures,
            tiebreaks=["version_id"],
        )
        .withColumns(
            {
                "valid_to": valid_to,
                "was_shortened": ~valid_to.eqNullSafe(F.col("valid_to")),
            }
        )
        .drop("next_start")
    )


def compact(history_df: DataFrame, spec: HistorySpec) -> DataFrame:
    """Merge each group of contiguous versions with identical tracked values into its first version."""
    start, end = (
        F.struct(F.col(boundary).alias("edge"), *spec.tracked)
        for boundary in ("valid_from", "valid_to")
    )
    extends_previous = start.eqNullSafe(F.col("previous_end"))
    group_start = F.when(
        ~extends_previous, F.struct("version_id", "valid_from", "place")
    )
    windowed_df = with_window_measures(
        history_df.select(
            "version_id", *spec.keys, *spec.tracked, "valid_from", "valid_to"
        ),
        spec.keys,
        VERSION_ORDER,
        {"place": sequences.row_number(), "previous_end": sequences.lag_value(end)},
        {
            "head": sequences.last_non_null(group_start),
            "is_continued": sequences.lead_value(extends_previous),
        },
    )
    return windowed_df.filter("is_continued IS NOT TRUE").select(
        "head.version_id",
        *spec.keys,
        *spec.tracked,
        "head.valid_from",
        "valid_to",
        (F.col("place") - F.col("head.place") + 1).alias("versions_merged"),
    )
