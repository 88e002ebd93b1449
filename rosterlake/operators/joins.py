"""Joins between a large, possibly skewed table and a lookup table with few rows per key."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from rosterlake.functions.columns import quoted, deterministic_salt
from rosterlake.operators.skew import HotKeys
from rosterlake.storage.scratch import materialize

# A lookup is broadcast only if its measured in-memory size does not exceed this setting.
MAX_BROADCAST_BYTES_SETTING = "spark.rosterlake.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 32 * 1024**2

LEFT_DRIVEN_JOINS = ("inner", "left", "left_semi", "left_anti")

_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)


@dataclass(frozen=True)
class Lookup:
    """The side of a join with few rows per key, materialized and sized in a single pass."""

    rows: DataFrame
    row_count: int
    is_small: bool

    @classmethod
    def measure(cls, df: DataFrame, sized_by: Sequence[str] | None = None) -> "Lookup":
        """Materialize ``df`` and check whether it is small enough to broadcast.

        If it is only used in semi and anti joins, which need just the join keys, pass those keys as ``sized_by``.
        """
        max_bytes = int(
            df.sparkSession.conf.get(
                MAX_BROADCAST_BYTES_SETTING, str(DEFAULT_MAX_BROADCAST_BYTES)
            )
        )
        observation = Observation()
        row_bytes = _estimate_row_bytes(df.select(*sized_by) if sized_by else df)
        materialized = materialize(
            df.observe(
                observation, F.count("*").alias("rows"), F.sum(row_bytes).alias("bytes")
            )
        )
        metrics = observation.get
        return cls(
            materialized, metrics["rows"], is_small=(metrics["bytes"] or 0) <= max_bytes
        )

    def join(self, left: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
        """Join ``left`` to this lookup, using a broadcast join if the lookup is small and a salted join otherwise."""
        if self.is_small:
            return left.join(F.broadcast(self.rows), list(keys), how)
        return salted_join(left, self.rows, keys, how)


def lookup_join(
    left: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join to a lookup table, broadcasting it only if it is small enough; see :class:`Lookup`."""
    return Lookup.measure(lookup).join(left, keys, how)


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a shuffle join that salts each hot key's left rows and replicates its right rows for every salt.

    Spark's built-in skew handling doesn't apply to a join whose input or output is aggregated by the same key.
    """
    if how not in LEFT_DRIVEN_JOINS:
        raise ValueError(f"A salted join is one of {LEFT_DRIVEN_JOINS}, not {how!r}.")
    salt_counts = HotKeys.find(left, keys).salts
    if not salt_counts:
        return left.join(right, list(keys), how)
    # Equal keys only hash to the same value if their data types match.
    right_keys = [F.col(key).try_cast(left.schema[key].dataType) for key in keys]
    salted = left.withColumn(
        "_salt",
        F.pmod(
            deterministic_salt(left), _salt_count(salt_counts, F.xxhash64(*keys))
        ).cast("int"),
    )
    all_salts = F.sequence(
        F.lit(0), _salt_count(salt_counts, F.xxhash64(*right_keys)) - 1
    )
    return salted.join(
        right.withColumn("_salt", F.explode(all_salts)), [*keys, "_salt"], how
    ).drop("_salt")


def _salt_count(salt_counts: Mapping[int, int], key_hash: Column) -> Column:
    counts_by_hash = F.create_map(
        *map(F.lit, chain.from_iterable(salt_counts.items()))
    ).cast("map<bigint,int>")
    return F.coalesce(counts_by_hash[key_hash], F.lit(1))


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate a row's in-memory size: 8 bytes per column, 8 for the null bitmap, plus all variable-width values."""
    variable_width_cols = (
        field.name
        for field in df.schema
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES)
    )
    widths = (
        F.coalesce(F.octet_length(F.col(quoted(name)).cast("string")), F.lit(0))
        for name in variable_width_cols
    )
    return sum(widths, F.lit(8 * (len(df.columns) + 1)))
