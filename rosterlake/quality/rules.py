"""Data quality rules used to build checks. Each rule produces a failure count and passes when it is zero.

To add a custom rule, write a function that returns a :class:`Rule`.
"""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, NumericType, StringType

from rosterlake.functions.columns import quoted, validate_identifier
from rosterlake.functions.times import timestamp_ntz_literal

Tables = Mapping[str, DataFrame]
Query = Callable[[DataFrame, Tables], DataFrame]


@dataclass(frozen=True, eq=False)
class Rule:
    """A rule that counts a table's failures using exactly one of ``fails_where``, ``aggregate`` or ``query``.

    Attributes:
        kind: the rule's name in reports.
        columns: required column names (case-sensitive) and their types. Unsafe identifiers are rejected.
        fails_where: a predicate matching failing rows. All row-level rules on a table share one scan.
        aggregate: a table-level aggregate expression, evaluated in the same scan.
        query: takes the target table and all tables by name, and returns a DataFrame whose first value is the count.
        offenders: optional, used with ``query``; returns the failing values of ``columns`` with a ``_rows`` count.
    """

    kind: str
    columns: Mapping[str, type[DataType]] = field(default_factory=dict)
    fails_where: Column | None = None
    aggregate: Column | None = None
    query: Query | None = None
    offenders: Query | None = None

    def __post_init__(self):
        for name in self.columns:
            validate_identifier(name)
        if (
            sum(
                strategy is not None
                for strategy in (self.fails_where, self.aggregate, self.query)
            )
            != 1
        ):
            raise ValueError(
                "A rule has exactly one of fails_where, aggregate and query."
            )

    def count(self) -> Column:
        """Return the aggregate expression that counts failures. Only applies to rules without a ``query``."""
        return (
            self.aggregate if self.fails_where is None else F.count_if(self.fails_where)
        )


def require_columns(df: DataFrame, columns: Mapping[str, type[DataType]]) -> None:
    """Raise ``ValueError`` if a required column is missing or has the wrong type."""
    actual_types = {column.name: column.dataType for column in df.schema}
    for name, expected_type in columns.items():
        if not isinstance(actual_types.get(name), expected_type):
            raise ValueError(
                f"There is no column {name!r} of {expected_type.__name__}."
            )


def not_null(column: str) -> Rule:
    """Fail rows where ``column`` is null."""
    return Rule("not_null", {column: DataType}, fails_where=F.isnull(column))


def non_negative(column: str) -> Rule:
    """Fail rows where ``column`` is negative. Nulls pass."""
    return Rule("non_negative", {column: NumericType}, fails_where=F.col(column) < 0)


def accepted_values(column: str, values: Iterable[str | None]) -> Rule:
    """Fail rows where the string ``column`` is not in ``values``. Nulls pass."""
    is_accepted = F.col(column).isin([value for value in values if value is not None])
    return Rule(
        "accepted_values",
        {column: StringType},
        fails_where=F.isnotnull(column) & ~is_accepted,
    )


def not_after(column: str, last_day: date, kind: str = "not_after") -> Rule:
    """Fail rows whose date or timestamp falls on a day after ``last_day``. Nulls pass."""
    return Rule(kind, {column: DataType}, fails_where=F.to_date(column) > last_day)


def not_empty() -> Rule:
    """Report one failure if the table is empty."""
    return Rule("not_empty", aggregate=F.when(F.count("*") > 0, 0).otherwise(1))


def row_count_between(min_rows: int, max_rows: int) -> Rule:
    """Report one failure if the row count is below ``min_rows`` or above ``max_rows``."""
    return Rule(
        "row_count_between",
        aggregate=F.when(F.count("*").between(min_rows, max_rows), 0).otherwise(1),
    )


def max_null_share(column: str, max_share: float) -> Rule:
    """Count null values in excess of the allowed ``max_share`` of all rows."""
    return Rule(
        "max_null_share",
        {column: DataType},
        aggregate=_count_excess_rows(F.isnull(column), max_share),
    )


def max_false_share(column: str, max_share: float) -> Rule:
    """Count false values in excess of the allowed ``max_share`` of all rows."""
    return Rule(
        "max_false_share",
        {column: BooleanType},
        aggregate=_count_excess_rows(~F.col(column), max_share),
    )


def mostly_between(
    column: str, min_value: float, max_value: float, max_share: float
) -> Rule:
    """Count out-of-range values in excess of the allowed ``max_share`` of all rows."""
    is_out_of_range = ~F.col(column).between(min_value, max_value)
    return Rule(
        "mostly_between",
        {column: NumericType},
        aggregate=_count_excess_rows(is_out_of_range, max_share),
    )


def plausible_time(column: str, first_day: date, max_days_ahead: int) -> Rule:
    """Fail rows dated before ``first_day`` or more than ``max_days_ahead`` days after the current date. Nulls pass."""
    is_plausible = F.to_date(column).between(
        first_day, F.date_add(F.current_date(), max_days_ahead)
    )
    return Rule("plausible_time", {column: DataType}, fails_where=~is_plausible)


def fresh(column: str, as_of: datetime, max_age: timedelta) -> Rule:
    """Report one failure if ``column`` has no timestamps or its latest is more than ``max_age`` before ``as_of``."""
    is_fresh = F.max(column) >= timestamp_ntz_literal(as_of - max_age)
    return Rule("fresh", {column: DataType}, aggregate=F.when(is_fresh, 0).otherwise(1))


def unique(*columns: str, nulls_fail: bool = False) -> Rule:
    """Count duplicate keys, not rows. Keys containing a null are ignored unless ``nulls_fail`` is set."""

    def find_duplicates(df: DataFrame, _: Tables) -> DataFrame:
        keys_df = df if nulls_fail else df.dropna(subset=columns)
        return (
            keys_df.groupBy(*columns)
            .agg(F.count("*").alias("_rows"))
            .filter("_rows > 1")
        )

    return _build_key_rule(
        "unique", dict.fromkeys(columns, DataType), find_duplicates, F.count("*")
    )


def relationships(
    column: str,
    parent: str,
    parent_column: str,
    nulls_fail: bool = False,
    key_type: type[DataType] = DataType,
) -> Rule:
    """Fail rows whose foreign key has no match in the ``parent`` table. Nulls pass unless ``nulls_fail`` is set."""
    validate_identifier(parent)
    validate_identifier(parent_column)

    def find_orphan_keys(df: DataFrame, tables: Tables) -> DataFrame:
        require_columns(tables[parent], {parent_column: key_type})
        child_keys_df = (df if nulls_fail else df.dropna(subset=column)).select(
            column, F.lit(False)
        )
        parent_keys_df = (
            tables[parent]
            .dropna(subset=parent_column)
            .select(parent_column, F.lit(True))
        )
        # Union and aggregate instead of joining to avoid skew from hot keys.
        return (
            child_keys_df.union(parent_keys_df)
            .toDF(column, "_is_parent")
            .groupBy(column)
            .agg(
                F.count("*").alias("_rows"),
                F.bool_or("_is_parent").alias("_has_parent"),
            )
            .filter("NOT _has_parent")
        )

    return _build_key_rule(
        "relationships", {column: key_type}, find_orphan_keys, F.sum("_rows")
    )


def sql(text: str) -> Rule:
    """Use the first value returned by a SQL query as the failure count.

    The query can reference the supplied tables and anything in the catalog. It runs as a subquery,
    which prevents DDL and DML statements.
    """
    escaped_sql = text.strip().rstrip(";").replace("{", "{{").replace("}", "}}")

    def run_query(df: DataFrame, tables: Tables) -> DataFrame:
        placeholders = {f"table_{index}": name for index, name in enumerate(tables)}
        ctes = ", ".join(
            f"{quoted(validate_identifier(name))} AS (SELECT * FROM {{{key}}})"
            for key, name in placeholders.items()
        )
        bindings = {key: tables[name] for key, name in placeholders.items()}
        return df.sparkSession.sql(
            f"WITH {ctes} SELECT * FROM (\n{escaped_sql}\n)", **bindings
        )

    return Rule("sql", query=run_query)


def _count_excess_rows(condition: Column, max_share: float) -> Column:
    return F.greatest(
        F.count_if(condition) - F.floor(F.count("*") * max_share), F.lit(0)
    )


def _build_key_rule(
    kind: str,
    columns: Mapping[str, type[DataType]],
    find_violations: Query,
    count_expr: Column,
) -> Rule:
    return Rule(
        kind,
        columns,
        query=lambda df, tables: find_violations(df, tables).select(count_expr),
        offenders=find_violations,
    )
