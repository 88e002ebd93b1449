"""Cleaning expressions for employee record fields, which regional systems send as strings.

Spark's casts accept far more than the agreed formats (bare years, exponents, time zones), so each value is validated
against a regex before casting. Leading and trailing spaces are ignored, and unparseable values become null.

The expressions are SQL strings because the catalog stores the staging view as SQL text. This lets the view and the
jobs share one definition.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterlake.functions.columns import quoted

# Accepted formats: yyyy-M-d, yyyy-M-d H:mm:ss, plain decimal numbers, and boolean literals.
DATE_PATTERN = r"(?!0000)\d{4}-\d{1,2}-\d{1,2}"
TIME_PATTERN = DATE_PATTERN + r" \d{1,2}:\d{2}:\d{2}"
AMOUNT_PATTERN = r"[+-]?\d+(?:\.\d+)?"
TRUE_VALUES = ("true", "t", "yes", "y", "1")
FALSE_VALUES = ("false", "f", "no", "n", "0")
BOOLEAN_PATTERN = f"(?i:{'|'.join(TRUE_VALUES + FALSE_VALUES)})"

# Field separator and null placeholder for surrogate keys. Published keys
# depend on both values.
KEY_SEPARATOR = "-"
KEY_NULL_MARKER = "_dbt_null_"

UNKNOWN_DEPARTMENT = "unknown"

TYPED_FIELDS = ("hire_date", "updated_at", "is_active", "salary")


def _safe_cast_sql(field: str, pattern: str, data_type: str) -> str:
    return rf"CASE WHEN {field} RLIKE r'\A *{pattern} *\z' THEN try_cast(trim({field}) AS {data_type}) END"


def _surrogate_key_sql(*fields: str) -> str:
    key_parts = ", ".join(
        f"coalesce(CAST({field} AS string), '{KEY_NULL_MARKER}')" for field in fields
    )
    return f"md5(concat_ws('{KEY_SEPARATOR}', {key_parts}))"


CLEANING_SQL = {
    # The key hashes the raw email, so a change in case or padding produces a new key.
    "employee_sk": _surrogate_key_sql("employee_id", "email"),
    "employee_id": "employee_id",
    "email": "lower(trim(email))",
    "hire_date": _safe_cast_sql("hire_date", DATE_PATTERN, "date"),
    "updated_at": _safe_cast_sql("updated_at", TIME_PATTERN, "timestamp_ntz"),
    "is_active": _safe_cast_sql("is_active", BOOLEAN_PATTERN, "boolean"),
    "department": f"coalesce(nullif(lower(trim(department)), ''), '{UNKNOWN_DEPARTMENT}')",
    "salary": _safe_cast_sql("salary", AMOUNT_PATTERN, "decimal(28,6)"),
}


def clean_field(field: str) -> Column:
    """Return the cleaned value of a field, derived from the string columns of a landed record."""
    return F.expr(CLEANING_SQL[field])


def is_unparseable(field: str) -> Column:
    """Return true where ``field``, one of ``TYPED_FIELDS``, is non-null but can't be parsed."""
    return F.isnotnull(field) & clean_field(field).isNull()


def surrogate_key(*columns: str) -> Column:
    """Return the MD5 hex digest of the columns cast to strings. The result is never null."""
    return F.expr(_surrogate_key_sql(*map(quoted, columns)))
