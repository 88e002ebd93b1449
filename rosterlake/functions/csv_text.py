"""Expressions for parsing a single CSV record.

Spark's CSV reader maps fields by position across all files, and silently accepts extra fields and unclosed
quotes. Each extract has its own header and must be rejected for exactly those errors, so lines are read as
text and split here. A quote opens only at the start of a field, embedded quotes are escaped by doubling, and
a backslash is a literal character.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values treated as null, whether quoted or not.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Possessive quantifiers prevent backtracking, keeping matching linear in field length.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf',((?:"{_QUOTED_TEXT})?[^,]*+)'
_INSIDE_AND_AFTER_QUOTES = rf'(?s)\A"({_QUOTED_TEXT})"?(.*)'
_ENDS_INSIDE_QUOTES = rf'\A(?:(?:"{_QUOTED_TEXT})?+[^,]*+,)*+"{_QUOTED_TEXT}\z'


def split_fields(line: Column) -> Column:
    """Split a CSV line into an array of unquoted field values.

    Text after a closing quote is kept as is, and an unclosed quote consumes the rest of the line. Most lines have
    no quotes and use a plain comma split instead of the field regex.
    """
    raw_fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD))
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def has_unclosed_quote(line: Column) -> Column:
    """Return true if the line ends inside a quoted field."""
    return line.contains('"') & line.rlike(_ENDS_INSIDE_QUOTES)


def continues_quoted_field(line: Column) -> Column:
    """Return true if a line starting inside quotes leaves them open or closes them at a field boundary."""
    return line.rlike(rf'\A{_QUOTED_TEXT}(?:\z|",|"\r?\z)')


def null_if_token(field: Column) -> Column:
    """Replace ``NULL_TOKENS`` with null. A cheap length check skips the lookup for most fields."""
    is_null_token = F.find_in_set(field, F.lit(",".join(NULL_TOKENS))) > 0
    return F.when(
        (F.octet_length(field) > max(map(len, NULL_TOKENS))) | ~is_null_token, field
    )


def _unquote(field: Column) -> Column:
    quoted_text, suffix = (
        F.regexp_extract(field, _INSIDE_AND_AFTER_QUOTES, group) for group in (1, 2)
    )
    unquoted = F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), suffix)
    return F.when(field.startswith('"'), unquoted).otherwise(field)
