"""Identifier handling and general-purpose column helpers."""

import re
from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str

IDENTIFIER_PATTERN = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")


def validate_identifier(name: str | None) -> str:
    """Return a schema, table or column name unchanged, or raise if it could allow SQL or path injection."""
    if not isinstance(name, str) or not IDENTIFIER_PATTERN.fullmatch(name):
        raise ValueError(
            f"Unsafe name {name!r}: use ASCII letters, digits and underscores, and no leading digit."
        )
    return name


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def stack_rows(column_names: Sequence[str], *rows: Sequence[ColumnOrName]) -> Column:
    """Unpivot each input row into one row per entry in ``rows``; each entry lists the values for ``column_names``."""
    return F.stack(F.lit(len(rows)), *chain.from_iterable(rows)).alias(*column_names)


def deterministic_salt(df: DataFrame) -> Column:
    """Return a salt that distributes rows, including exact duplicates in different partitions.

    Unlike ``rand``, it is stable across task retries.
    """
    hashable_columns = [
        quoted(name) for name, data_type in df.dtypes if "map<" not in data_type
    ]
    return F.xxhash64(F.spark_partition_id(), *hashable_columns)
