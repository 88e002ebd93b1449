"""Build-time data tests, declared per model and column separately from the model definitions."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rosterlake.marts.targets import SALARY_CLASSES
from rosterlake.quality.checks import Check, CheckResult
from rosterlake.quality.rules import (
    Rule,
    accepted_values,
    non_negative,
    not_after,
    not_null,
    relationships,
    unique,
)
from rosterlake.session import create_local_df

Declarations = Mapping[str, Mapping[str, Sequence[Callable[[str], Rule]]]]

# Business key of each model, used to identify rows in failure reports.
ROW_KEYS = {
    **dict.fromkeys(("raw", "staging", "enriched", "fact", "history"), "employee_id"),
    **dict.fromkeys(("targets", "dim", "headcount"), "department"),
}

OUTCOME_SCHEMA = "model string, test_name string, column_name string, failing_rows bigint, passed boolean"


def build_declared_checks(declarations: Declarations) -> list[Check]:
    """Build checks from a ``{table: {column: [rule_factory, ...]}}`` mapping."""
    tests = [
        (table, column, rule_factory(column))
        for table, columns in declarations.items()
        for column, rule_factories in columns.items()
        for rule_factory in rule_factories
    ]
    return [
        Check(
            f"{table}__{column}__{rule.kind}",
            table,
            rule,
            f"{rule.kind} test of {table}.{column}",
        )
        for table, column, rule in tests
    ]


def results_to_df(spark: SparkSession, results: Iterable[CheckResult]) -> DataFrame:
    """Convert declared test results to a DataFrame with one row per test."""
    result_rows = []
    for result in results:
        rule = result.check.rule
        result_rows.append(
            (
                result.check.table,
                rule.kind,
                ",".join(rule.columns),
                result.failing_rows,
                result.passed,
            )
        )
    return create_local_df(spark, result_rows, OUTCOME_SCHEMA)


def build_model_tests(as_of_date: date) -> list[Check]:
    """Build the tests for the source, targets, models and history. Nulls fail only ``not_null``."""
    accepted_salary_classes = partial(accepted_values, values=SALARY_CLASSES)
    return build_declared_checks(
        {
            "raw": {
                "employee_id": [not_null],
                "email": [not_null],
                "updated_at": [not_null],
            },
            "targets": {
                "department": [not_null, unique],
                "target_avg_salary": [non_negative],
                "target_headcount": [non_negative],
            },
            "staging": {
                "employee_sk": [not_null, unique],
                "employee_id": [not_null, unique],
                "email": [not_null],
                "updated_at": [not_null],
                "is_active": [not_null],
                "salary": [non_negative],
            },
            "enriched": {
                "employee_sk": [not_null],
                "salary_vs_target": [accepted_salary_classes],
            },
            "dim": {
                "department_sk": [not_null, unique],
                "department": [not_null, unique],
            },
            "fact": {
                "employee_sk": [not_null],
                "employee_id": [not_null, unique],
                "email": [not_null],
                "hire_date": [
                    not_null,
                    partial(not_after, last_day=as_of_date, kind="no_future_hires"),
                ],
                "department": [
                    partial(relationships, parent="dim", parent_column="department")
                ],
                "salary": [non_negative],
                "salary_vs_target": [accepted_salary_classes],
                "years_of_service": [non_negative],
                "loaded_at": [not_null],
            },
            "headcount": {
                "hired_month": [not_null],
                "department": [not_null],
                "headcount": [non_negative],
            },
            "history": {"employee_id": [not_null]},
        }
    )
