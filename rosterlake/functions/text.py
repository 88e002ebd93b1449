"""String normalization and concatenation helpers."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterlake.functions.columns import ColumnOrName


def normalize_text(text: ColumnOrName) -> Column:
    """Lowercase the text and trim leading and trailing spaces. Tabs and other whitespace are preserved."""
    return F.lower(F.trim(text))


def concat_sorted(names: ColumnOrName) -> Column:
    """Sort an array of names by code point and join them with commas."""
    return F.array_join(F.sort_array(names), ",")


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true, comma-separated in input order, or an empty string if none match."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )
