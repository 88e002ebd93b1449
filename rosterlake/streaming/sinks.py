"""Idempotent micro-batch sinks that minimize write amplification."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.operators.joins import Lookup
from rosterlake.operators.latest import get_latest_per_key
from rosterlake.storage.scratch import materialize
from rosterlake.storage.warehouse import TableLayout, Table

# Compact an upsert table once appends have grown its row count by this fraction, or after this many batches.
COMPACT_AT_GROWTH = 0.25
COMPACTION_BATCH_THRESHOLD = 50

# Maximum number of keys to push down as an IN list. Larger key sets use a min/max range predicate.
MAX_LISTED_KEYS = 1000


def append_new_rows(table: Table, batch_df: DataFrame, id_col: str) -> None:
    """Append rows whose ``id_col`` value is not already in the table. IDs must be unique within the batch.

    The anti join scans only the batch's ID range, so most files from older batches are skipped.
    """
    if table.exists():
        batch_df = materialize(batch_df)
        min_id, max_id = batch_df.select(F.min(id_col), F.max(id_col)).first()
        if min_id is None:
            return
        batch_df = batch_df.join(
            table.read().filter(F.col(id_col).between(min_id, max_id)),
            id_col,
            "left_anti",
        )
    table.append(batch_df)


class UpsertTable:
    """A merge-on-read table that keeps the latest row per key, as ranked by ``order``.

    Updates are spread across the table, so copy-on-write would rewrite every file for every batch. Instead, batches
    are appended and deduplicated on read until compaction removes the superseded rows. Out-of-order and replayed
    batches don't affect the result.

    ``order`` is a sequence of SQL expressions. The catalog view exposes only the latest row per key, excluding rows
    whose ``deletion_marker`` column is true.
    """

    def __init__(
        self,
        table: Table,
        keys: Sequence[str],
        order: Sequence[str],
        deletion_marker: str | None = None,
    ):
        self.table = table
        self.keys = keys
        self.order = order
        self.deletion_marker = deletion_marker
        self.private_columns = [deletion_marker] if deletion_marker else []

    def upsert(self, batch_df: DataFrame) -> None:
        """Upsert a batch atomically. Rows are written sorted by key."""
        metadata = {"view": self._view()}
        self.table.append(
            self.winners(batch_df).sortWithinPartitions(*self.keys), notes=metadata
        )
        if self._needs_compaction():
            self.table.replace(
                self.read(), TableLayout(cluster_by=tuple(self.keys)), metadata
            )

    def winners(self, rows: DataFrame) -> DataFrame:
        """Deduplicate ``rows``, keeping the latest row per key."""
        return get_latest_per_key(
            rows, self.keys, [F.expr(expr) for expr in self.order]
        )

    def read(self) -> DataFrame:
        """Return the table's latest row for each key."""
        version = self.table.version()
        df = self.table.read(version=version)
        return df if len(version.parts) == 1 else self.winners(df)

    def read_matching(self, lookup: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Return the latest rows inner-joined with ``lookup``, which must be unique on the key columns ``join_keys``.

        A predicate on the first key is pushed down to the scan, so a small batch reads only pages that may match.
        """
        lookup = Lookup.measure(lookup)
        return self.winners(
            lookup.join(
                self.table.read().filter(_in_key_range(lookup, join_keys[0])),
                join_keys,
                "inner",
            )
        )

    def _view(self) -> str:
        order_by = ", ".join(f"{expr} DESC" for expr in self.order)
        rank_expr = f"row_number() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY {order_by})"
        return f"""
            SELECT * EXCEPT ({", ".join(["_rank", *self.private_columns])})
            FROM (SELECT *, {rank_expr} AS _rank FROM {{rows}})
            WHERE _rank = 1 AND NOT {self.deletion_marker or "false"}"""

    def _needs_compaction(self) -> bool:
        base_part, *delta_parts = self.table.version().parts
        if not delta_parts or len(delta_parts) >= COMPACTION_BATCH_THRESHOLD:
            return bool(delta_parts)
        return (
            self.table.read(delta_parts).count()
            >= COMPACT_AT_GROWTH * self.table.read([base_part]).count()
        )


class LastWriteWinsTable(UpsertTable):
    """An :class:`UpsertTable` for derived rows, with last-write-wins semantics."""

    def __init__(self, table: Table, keys: Sequence[str]):
        super().__init__(table, keys, order=["revision"])
        self.private_columns = ["revision"]

    def upsert(self, batch_df: DataFrame) -> None:
        super().upsert(
            batch_df.withColumn("revision", F.lit(self.table.version().number))
        )


def _in_key_range(lookup: Lookup, key: str) -> Column:
    if lookup.row_count <= MAX_LISTED_KEYS:
        return F.col(key).isin([value for [value] in lookup.rows.select(key).collect()])
    return F.col(key).between(*lookup.rows.select(F.min(key), F.max(key)).first())
