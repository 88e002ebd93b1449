"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# In Java regexes, whitespace covers only the space and the ASCII control characters from tab to carriage return.
WORD_PATTERN = r"\S+"

# Composite key for joining per-row results back to the input. It also handles null and duplicate IDs.
ROW_KEY = ("id_key", "content_key")

MAX_ID = 2**63 - 1


def or_empty(name: str) -> Column:
    """Replace nulls in a string column with the empty string."""
    return F.coalesce(F.col(name), F.lit("")).alias(name)


def long_id(name: str = "doc_id") -> Column:
    """Cast an integer ID column to long."""
    return F.col(name).cast("long").alias(name)


def row_key(
    id_column: str = "doc_id", content_columns: tuple[str, ...] = ("text",)
) -> list[Column]:
    """Build the non-null ``ROW_KEY`` columns, equal for rows with the same ID and content. Null IDs sort last."""
    key_exprs = F.coalesce(long_id(id_column), F.lit(MAX_ID)), F.xxhash64(
        *map(or_empty, content_columns)
    )
    return [expr.alias(name) for expr, name in zip(key_exprs, ROW_KEY, strict=True)]


def with_columns_evaluated_once(input_df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    Spark inlines ordinary column expressions into downstream filters and lambdas. Re-splitting a text inside a
    lambda over its words would take quadratic time. Generator output is never inlined, which avoids this.
    """
    return input_df.select(
        "*",
        F.inline(
            F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Expression form of :func:`with_columns_evaluated_once`."""
    return F.transform(F.array(value), body)[0]


def total(values: Column, data_type: str = "double") -> Column:
    """Sum the elements of an array, returning 0 if it is empty."""
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def extract_matches(text: Column | str, pattern: str) -> Column:
    """Return all matches of a regular expression as an array."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)
