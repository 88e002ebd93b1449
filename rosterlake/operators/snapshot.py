"""SCD Type 2 history for any keyed table: one row per version, valid over ``[valid_from, valid_to)``."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from rosterlake.errors import DuplicateKeyError
from rosterlake.functions.times import timestamp_ntz_literal
from rosterlake.operators.joins import Lookup
from rosterlake.operators.latest import get_latest_per_key
from rosterlake.operators.sequences import lead_value, with_window_measures, row_number
from rosterlake.storage.warehouse import VersionMetadata, Table

log = logging.getLogger(__name__)

OPEN_PART = "state=open"
ENDS_PART = "state=ends"


@dataclass(frozen=True)
class HistorySpec:
    """The key columns, change timestamp column and other tracked columns of a history table."""

    keys: tuple[str, ...]
    changed_at: str
    tracked: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        """The source columns stored with each version."""
        return [*self.keys, *self.tracked, self.changed_at]


def build_history_from_log(
    changes: DataFrame,
    spec: HistorySpec,
    tiebreaks: Sequence[str],
    run: Column | None = None,
) -> DataFrame:
    """Build the full history from a change log, adding ``version_no``, ``valid_from`` and ``valid_to``.

    Changes with the same key and timestamp are deduplicated, keeping the greatest by ``tiebreaks``. If ``run`` is
    given (e.g. the change date), only a key's last change per run is kept, as if a snapshot followed each run.
    Changes with a null key or timestamp are ignored.
    """
    valid_changes = changes.dropna(subset=[*spec.keys, spec.changed_at])
    order_col = spec.changed_at
    if run is not None:
        valid_changes = valid_changes.withColumn("_run", run)
        order_col = "_run"
        tiebreaks = [spec.changed_at, *tiebreaks]
    measures = {"version_no": row_number(), "valid_to": lead_value(spec.changed_at)}
    versions = with_window_measures(
        valid_changes, spec.keys, [order_col], measures, tiebreaks=tiebreaks
    )
    valid_from = F.col(spec.changed_at).alias("valid_from")
    return versions.select(
        *spec.keys, "version_no", *spec.tracked, valid_from, "valid_to"
    )


def get_versions_as_of(
    history: DataFrame,
    keys: Sequence[str],
    as_of: datetime,
    tiebreaks: Sequence[str] = (),
) -> DataFrame:
    """Return each key's version at ``as_of``. If versions overlap, use the one with the latest ``valid_from``."""
    as_of_ts = timestamp_ntz_literal(as_of)
    valid_versions = history.filter(
        (F.col("valid_from") <= as_of_ts)
        & (F.isnull("valid_to") | (F.col("valid_to") > as_of_ts))
    )
    return get_latest_per_key(valid_versions, keys, ["valid_from", *tiebreaks])


class HistoryTable:
    """An SCD Type 2 table that is updated incrementally, one snapshot at a time.

    Open versions live in one partition and each run's closed versions in another. A private partition tracks the last
    end time of each deleted key. A run reads and rewrites only the end times and open versions, and adds one closed
    partition, in one commit. Runs never reread or rewrite closed versions, so their cost doesn't grow with the history.
    """

    def __init__(self, table: Table, spec: HistorySpec):
        self.table = table
        self.spec = spec

    def start_from(self, versions: DataFrame) -> None:
        """Initialize the table from an existing history as is, including any inconsistencies."""
        if self.table.exists():
            raise ValueError(f"Table {self.table} already holds a history.")
        self._store(
            _union_with_end_times(
                versions.withColumn("merge_action", F.lit("kept")),
                _get_latest_end_times(versions, self.spec),
            )
        )

    def read(self) -> DataFrame:
        """Return all versions, with ``merge_action`` showing what the latest run did to each."""
        version = self.table.version()
        latest_parts = version.parts.keys() & set(version.notes.get("latest_parts", ()))
        earlier_versions = self.table.read(
            version.public_parts.keys() - latest_parts, version
        )
        return self.table.read(latest_parts, version).unionByName(
            earlier_versions.withColumn("merge_action", F.lit("kept"))
        )

    def version_counts(self) -> tuple[int, int]:
        """Return the total and open version counts recorded at write time."""
        metadata = self.table.version().notes
        return (
            metadata["closed_versions"] + metadata["open_versions"],
            metadata["open_versions"],
        )

    def snapshot(
        self,
        source: DataFrame,
        run_time: datetime,
        audit_columns: Mapping[str, Column] | None = None,
    ) -> int:
        """Merge a full ``source`` snapshot as of ``run_time``. No data is written if no version changes.

        An open version is ``closed_changed`` at a strictly later change timestamp, ``closed_deleted`` at ``run_time``
        if its key is missing from the source, and otherwise ``kept``; it never ends before it starts. A source row is
        ``opened``, with ``audit_columns`` added, if its key then has no open version; it starts no earlier than the
        key's last end time. The source is read twice, so it should be cheap to read.

        Returns:
            The number of source rows skipped because their change timestamp is null.

        Raises:
            DuplicateKeyError: if the source has a duplicate or null key. The history is left unchanged.
        """
        candidates = self._as_new_versions(source, audit_columns or {})
        if not self.table.exists():
            _, null_ts_count = self._events(source, candidates.limit(0))
            self._store(_union_with_end_times(candidates, candidates.limit(0)))
            return null_ts_count
        if "private_parts" not in self.table.version().notes:
            self._adopt_stored_history()

        version = self.table.version()
        keys = self.spec.keys
        open_versions = self.table.read(version.parts.keys() & {OPEN_PART}, version)
        end_times = self.table.read(version.parts.keys() & {ENDS_PART}, version)
        # Few keys change per run. If they are small enough to broadcast, neither side's full rows are shuffled.
        events, null_ts_count = self._events(
            source, open_versions.unionByName(end_times)
        )
        if events.row_count == null_ts_count:
            self.table.annotate({"latest_parts": []})
            return null_ts_count
        self._store(
            self._apply(
                events,
                _union_with_end_times(open_versions, end_times),
                candidates,
                run_time,
            )
        )
        return null_ts_count

    def _as_new_versions(
        self, source: DataFrame, audit_columns: Mapping[str, Column]
    ) -> DataFrame:
        changed_at = F.col(self.spec.changed_at)
        null_valid_to = F.lit(None).cast(source.schema[self.spec.changed_at].dataType)
        return (
            source.filter(changed_at.isNotNull())
            .select(*self.spec.columns)
            .withColumns(
                {
                    **audit_columns,
                    "valid_from": changed_at,
                    "valid_to": null_valid_to,
                    "merge_action": F.lit("opened"),
                }
            )
        )

    def _apply(
        self,
        events: Lookup,
        existing: DataFrame,
        candidates: DataFrame,
        run_time: datetime,
    ) -> DataFrame:
        """Apply change events to open versions, end times and candidates in one join, and return the updated rows."""
        keys = self.spec.keys
        run_ts = timestamp_ntz_literal(run_time)
        combined = existing.unionByName(
            candidates.withColumn("_role", F.lit("candidate")), allowMissingColumns=True
        )
        is_deleted = F.col("_source_rows") == 0
        is_changed = F.col("_changed_at") > F.col(self.spec.changed_at)
        is_inserted = F.expr("_newest_open IS NULL AND _changed_at IS NOT NULL")
        is_version = F.col("_role") == "version"
        is_candidate = F.col("_role") == "candidate"
        should_open = is_inserted | F.expr("_changed_at > _newest_open")
        is_outdated = (is_deleted | is_inserted).eqNullSafe(True)
        should_keep = F.when(is_candidate, should_open).otherwise(
            is_version | ~is_outdated
        )
        closed_at = F.greatest(
            F.when(is_deleted, run_ts).otherwise(F.col("_changed_at")), "valid_from"
        )
        action = (
            F.when(is_deleted, "closed_deleted")
            .when(is_changed, "closed_changed")
            .otherwise("kept")
        )
        updates = {
            "valid_from": F.greatest(
                "valid_from", F.when(is_candidate, F.col("_covered_until"))
            ),
            "valid_to": F.when(
                is_version & (is_deleted | is_changed), closed_at
            ).otherwise(F.col("valid_to")),
            "merge_action": F.when(is_version, action).otherwise(F.col("merge_action")),
        }
        merged = (
            events.join(combined, keys, "left")
            .filter(should_keep)
            .withColumns(updates)
            .select(*combined.columns)
        )
        end_time = F.greatest(run_ts, "_covered_until").cast(
            existing.schema["valid_to"].dataType
        )
        new_end_times = events.rows.filter(is_deleted).select(
            *keys, end_time.alias("valid_to"), F.lit("end").alias("_role")
        )
        return merged.unionByName(new_end_times, allowMissingColumns=True)

    def _events(self, source: DataFrame, history: DataFrame) -> tuple[Lookup, int]:
        """Detect changes per key, reject duplicate or null keys, and count source rows with a null change timestamp."""
        in_source = F.col("_source_rows") > 0
        observation = Observation()
        has_null_key = F.array_contains(F.array(*map(F.isnull, self.spec.keys)), True)
        bad_key_count = F.count_if(
            (F.col("_source_rows") > 1) | (in_source & has_null_key)
        ).alias("bad_keys")
        null_ts_count = F.count_if(in_source & F.isnull("_changed_at")).alias("undated")
        events = Lookup.measure(
            _compare_keys(source, history, self.spec).observe(
                observation, bad_key_count, null_ts_count
            )
        )
        counts = observation.get
        if counts["bad_keys"]:
            raise DuplicateKeyError(
                f"The source of {self.table} has {counts['bad_keys']} repeated or null key(s)."
            )
        if counts["undated"]:
            log.warning(
                "%s source row(s) of %s have no %s.",
                counts["undated"],
                self.table,
                self.spec.changed_at,
            )
        return events, counts["undated"]

    def _adopt_stored_history(self) -> None:
        """Run a one-time backfill of end times for a history that was stored without them."""
        versions = self.table.read()
        self._store(
            _union_with_end_times(versions, _get_latest_end_times(versions, self.spec)),
            drop=self.table.version().parts,
        )

    def _store(
        self, df: DataFrame, drop: Iterable[str] = (OPEN_PART, ENDS_PART)
    ) -> None:
        closed_state = f"closed_{self.table.next_number()}"
        observation = Observation()
        previous_closed_count = self.table.version().notes.get("closed_versions", 0)

        def build_metadata() -> VersionMetadata:
            return {
                "private_parts": [ENDS_PART],
                "latest_parts": [OPEN_PART, f"state={closed_state}"],
                "open_versions": observation.get["open"],
                "closed_versions": previous_closed_count
                + observation.get[closed_state],
            }

        partition_value = (
            F.when(F.col("_role") == "end", "ends")
            .when(F.isnull("valid_to"), "open")
            .otherwise(closed_state)
        )
        df = df.withColumn("state", partition_value).drop("_role")
        counts = (
            F.count_if(F.col("state") == state).alias(state)
            for state in ("open", closed_state)
        )
        self.table.replace_parts(
            df.observe(observation, *counts), ["state"], drop, build_metadata
        )


def _union_with_end_times(versions: DataFrame, end_times: DataFrame) -> DataFrame:
    """Union versions and end times, tagging each row with its ``_role``."""
    end_times = end_times.withColumn("_role", F.lit("end"))
    return versions.withColumn("_role", F.lit("version")).unionByName(
        end_times, allowMissingColumns=True
    )


def _get_latest_end_times(versions: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return each key's latest covered time as ``valid_to``, omitting open keys whose open versions all start then."""
    covered_until = F.max(F.coalesce("valid_to", "valid_from")).alias("valid_to")
    first_open = F.min(F.when(F.isnull("valid_to"), F.col("valid_from"))).alias(
        "_first_open"
    )
    end_times = versions.groupBy(*spec.keys).agg(covered_until, first_open)
    return end_times.filter("_first_open IS NULL OR valid_to > _first_open").drop(
        "_first_open"
    )


def _compare_keys(
    source: DataFrame, history: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Summarize source and history for each key that is new, changed, deleted, duplicated or missing a timestamp.

    Uses a single aggregation over the keys and timestamps of both sides, so keys with many versions stay cheap.
    """
    source_keys = source.select(
        *spec.keys,
        F.col(spec.changed_at).alias("_changed_at"),
        F.lit(True).alias("_offered"),
    )
    history_keys = history.select(
        *spec.keys,
        F.when(F.isnull("valid_to"), F.col(spec.changed_at)).alias("_open"),
        F.coalesce("valid_to", "valid_from").alias("_covered_until"),
    )
    return (
        source_keys.unionByName(history_keys, allowMissingColumns=True)
        .groupBy(*spec.keys)
        .agg(
            F.count("_offered").alias("_source_rows"),
            F.max("_changed_at").alias("_changed_at"),
            F.min("_open").alias("_oldest_open"),
            F.max("_open").alias("_newest_open"),
            F.max("_covered_until").alias("_covered_until"),
        )
        .filter("_source_rows > 0 OR _newest_open IS NOT NULL")
        .filter("(_source_rows = 1 AND _changed_at <= _oldest_open) IS NOT TRUE")
    )
