"""Identify extracts among delivered files and parse each using its own header."""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.csv_text import (
    has_unclosed_quote,
    null_if_token,
    split_fields,
)
from rosterlake.functions.text import concat_sorted
from rosterlake.operators.joins import lookup_join
from rosterlake.sources.deliveries import EXTRACT_PREFIX, EXTRACT_SUFFIX, Delivery
from rosterlake.sources.tables import RECORD_FIELDS

LINEAGE_COLUMNS = ("source_region", "source_file", "ingested_at")
RECORD_COLUMNS = (
    "line_id",
    "file_id",
    "run_date",
    *RECORD_FIELDS,
    *LINEAGE_COLUMNS,
    "extra_columns",
)

_EXTRACT_NAME_PATTERN = (
    rf"(?s)\A{re.escape(EXTRACT_PREFIX)}(.*){re.escape(EXTRACT_SUFFIX)}\z"
)


def find_extracts(files_df: DataFrame) -> DataFrame:
    """Filter files by the extract name pattern and add ``source_region``, ``header`` and ``missing_columns``."""
    return (
        files_df.filter(F.col("file_name").rlike(_EXTRACT_NAME_PATTERN))
        .withColumn(
            "source_region", F.regexp_extract("file_name", _EXTRACT_NAME_PATTERN, 1)
        )
        .withColumn("header", F.coalesce(split_fields(F.col("header_line")), F.array()))
        .withColumn(
            "missing_columns",
            concat_sorted(F.array_except(F.lit(list(RECORD_FIELDS)), "header")),
        )
    )


def read_records(delivery: Delivery) -> DataFrame:
    """Parse each non-empty extract line into a row, keeping all fields as strings.

    The output has ``RECORD_COLUMNS``, the ``record_text``, a ``malformed`` flag (too many fields or an unclosed
    quote) and the file's ``missing_columns``. Short records are padded with nulls. Non-required columns go into
    the ``extra_columns`` map, so files of every layout share one schema and one scan.
    """
    line = F.col("record_text")
    required_positions = F.col("required_places")
    lines_df = lookup_join(
        delivery.lines.filter(line != ""),
        _get_file_layouts(delivery.files),
        ["file_id"],
        "inner",
    )

    def get_field_value(position: Column) -> Column:
        return null_if_token(F.get("fields", position))

    return lines_df.withColumn("fields", split_fields(line)).select(
        "line_id",
        "file_id",
        "run_date",
        *(
            get_field_value(required_positions[index]).alias(name)
            for index, name in enumerate(RECORD_FIELDS)
        ),
        *LINEAGE_COLUMNS,
        F.transform_values(
            "extra_places", lambda _, position: get_field_value(position)
        ).alias("extra_columns"),
        ((F.size("fields") > F.col("width")) | has_unclosed_quote(line)).alias(
            "malformed"
        ),
        "record_text",
        "missing_columns",
    )


def resolve_extra_column_names(header_names: Iterable[str]) -> dict[str, str]:
    """Map each non-required header name to a unique, sanitized column name.

    Spark column names are case-insensitive, so collisions such as ``Email`` with ``email`` are resolved by appending
    underscores. Non-alphanumeric characters are replaced with underscores.
    """
    column_mapping = {}
    used_names = set(RECORD_COLUMNS)
    for name in sorted(set(header_names) - set(RECORD_FIELDS)):
        column = re.sub(r"\W", "_", name).lstrip("_") or "unnamed"
        while column.lower() in used_names:
            column += "_"
        used_names.add(column.lower())
        column_mapping[name] = column
    return column_mapping


def with_extra_columns(
    records_df: DataFrame, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Flatten the ``extra_columns`` map into top-level columns, which are null where the source file lacks them."""
    column_exprs = {
        column: F.col("extra_columns")[name] for name, column in column_mapping.items()
    }
    return records_df.withColumns(column_exprs).drop("extra_columns")


def _get_file_layouts(files_df: DataFrame) -> DataFrame:
    """Return each extract's lineage and column positions. Duplicate header names use the first occurrence."""

    def get_positions(names: Column) -> Column:
        return F.transform(
            names, lambda name: F.array_position("header", name).cast("int") - 1
        )

    required_names = F.lit(list(RECORD_FIELDS))
    extra_names = F.array_except("header", required_names)
    return find_extracts(files_df).select(
        "file_id",
        "run_date",
        "source_region",
        F.col("file_name").alias("source_file"),
        F.col("arrived_at").alias("ingested_at"),
        "missing_columns",
        F.size("header").alias("width"),
        get_positions(required_names).alias("required_places"),
        F.map_from_arrays(extra_names, get_positions(extra_names)).alias(
            "extra_places"
        ),
    )
