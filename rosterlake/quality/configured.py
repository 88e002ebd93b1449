"""Config-driven data quality checks, loaded from a table or a JSON file."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StringType

from rosterlake.functions.columns import validate_identifier
from rosterlake.quality import rules
from rosterlake.quality.checks import ERROR, Check, run_checks, sql_check
from rosterlake.quality.rules import Rule, Tables
from rosterlake.session import create_local_df

# Maps each rule kind to a factory that builds a Rule from target_column and rule_args, or raises if they are invalid.
RuleKinds = Mapping[str, Callable[[str | None, Sequence[str] | None], Rule]]


def _build_relationships_rule(column: str, args: Sequence[str]) -> Rule:
    parent, parent_column = args
    return rules.relationships(column, parent, parent_column, key_type=StringType)


RULE_KINDS: RuleKinds = {
    "not_null": lambda column, _: rules.not_null(column),
    "unique": lambda column, _: rules.unique(column),
    "non_negative": lambda column, _: rules.non_negative(column),
    "accepted_values": rules.accepted_values,
    "relationships": _build_relationships_rule,
    "not_empty": lambda *_: rules.not_empty(),
    "row_count_between": lambda _, args: rules.row_count_between(*map(int, args)),
    "max_null_share": lambda column, args: rules.max_null_share(
        column, *map(float, args)
    ),
    "max_false_share": lambda column, args: rules.max_false_share(
        column, *map(float, args)
    ),
    "mostly_between": lambda column, args: rules.mostly_between(
        column, *map(float, args)
    ),
    "plausible_time": lambda column, args: rules.plausible_time(
        column, date.fromisoformat(args[0]), int(args[1])
    ),
}


def load_configured_checks(
    suite_df: DataFrame, custom_kinds: RuleKinds | None = None
) -> dict[int, Check]:
    """Load checks from a DataFrame with the ``quality_checks`` schema, keyed by ``check_id`` in ascending order."""
    rule_kinds = {**RULE_KINDS, **(custom_kinds or {})}
    rows = sorted(suite_df.collect(), key=lambda row: row.check_id)
    return {row.check_id: _build_check(row, rule_kinds) for row in rows}


def run_configured_checks(
    suite_df: DataFrame, tables: Tables, custom_kinds: RuleKinds | None = None
) -> DataFrame:
    """Run the checks in ``suite_df`` against ``tables`` and return one result row per check.

    ``suite_df`` must have the ``quality_checks`` schema. ``custom_kinds`` extends the built-in rule kinds.
    """
    spark = suite_df.sparkSession
    checks = load_configured_checks(suite_df, custom_kinds)
    report = run_checks(spark, list(checks.values()), tables)
    result_rows = [
        (
            check_id,
            result.check.name,
            result.check.severity,
            result.failing_rows,
            result.passed,
        )
        for check_id, result in zip(checks, report.results, strict=True)
    ]
    return create_local_df(
        spark,
        result_rows,
        "check_id bigint, check_name string, severity string, failing_rows bigint, passed boolean",
    )


def read_sql_checks(spark: SparkSession, path: str) -> list[Check]:
    """Read a JSON list of checks, each with ``name``, ``table``, ``sql`` and optional ``description``, ``severity``."""
    schema = (
        "name string, description string, table string, sql string, severity string"
    )
    entries = spark.read.json(path, schema, multiLine=True, mode="FAILFAST")
    entries = entries.fillna({"description": "", "severity": ERROR}).collect()
    if any(None in entry for entry in entries):
        raise ValueError(f"Each check in {path} needs a name, a table and sql.")
    return [sql_check(**entry.asDict()) for entry in entries]


def _build_check(row: Row, rule_kinds: RuleKinds) -> Check:
    try:
        validate_identifier(row.target_table)
        rule = rule_kinds[row.rule_kind](row.target_column, row.rule_args)
    except Exception as error:
        rule = _build_misconfigured_rule(error)
    return Check(row.check_name, row.target_table, rule, row.description, row.severity)


def _build_misconfigured_rule(cause: Exception) -> Rule:
    def raise_config_error(*_) -> DataFrame:
        raise ValueError(f"Its settings are unfit: {cause!r}.")

    return Rule("misconfigured", query=raise_config_error)
