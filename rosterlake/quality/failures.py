"""Quarantine invalid rows and report the rows and keys that fail quality checks."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.functions.text import concat_matching_names, normalize_text
from rosterlake.quality.checks import QualityReport
from rosterlake.quality.rules import Rule, Tables, non_negative, not_after, not_null
from rosterlake.session import create_local_df, run_concurrently
from rosterlake.storage.scratch import materialize
from rosterlake.storage.warehouse import Table

FINDING_SCHEMA = """
    model string, test_name string, column_name string, row_key string, failing_value string, row_count bigint"""


def build_record_tests(as_of_date: date) -> dict[str, Rule]:
    """Build the row-level tests that an employee record must pass to be published."""
    return {
        "email_not_null": not_null("email"),
        "hire_date_not_null": not_null("hire_date"),
        "is_active_not_null": not_null("is_active"),
        "no_future_hires": not_after("hire_date", as_of_date),
        "salary_non_negative": non_negative("salary"),
    }


def with_failed_tests(df: DataFrame, tests: Mapping[str, Rule]) -> DataFrame:
    """Add a ``failed_tests`` column with the comma-separated names of the row-level tests each row fails."""
    if unsupported_tests := [
        name for name, rule in tests.items() if rule.fails_where is None
    ]:
        raise ValueError(f"The tests {unsupported_tests} don't apply to single rows.")
    return df.withColumn(
        "failed_tests",
        concat_matching_names({name: rule.fails_where for name, rule in tests.items()}),
    )


def publish_or_quarantine(
    df: DataFrame, tests: Mapping[str, Rule], target: Table, quarantine: Table
) -> list[int]:
    """Overwrite ``target`` with the valid rows and ``quarantine`` with the rest, and return both row counts."""
    tested_df = materialize(with_failed_tests(df, tests))
    valid_df = tested_df.filter("failed_tests = ''").drop("failed_tests")
    invalid_df = tested_df.filter("failed_tests != ''")
    return run_concurrently(
        df.sparkSession,
        [lambda: target.replace(valid_df), lambda: quarantine.replace(invalid_df)],
    )


def build_findings(
    spark: SparkSession,
    report: QualityReport,
    tables: Tables,
    row_keys: Mapping[str, str],
) -> DataFrame:
    """Return the failing values and their row counts for each failed check in ``report``.

    Row-level failures include a ``row_key``, taken from the table's key column in ``row_keys``.
    Table-level checks and checks that couldn't run are skipped because they have no failing values.
    """
    finding_dfs = [create_local_df(spark, [], FINDING_SCHEMA)]
    for check in (result.check for result in report.results if result.failing_rows > 0):
        rule, df = check.rule, tables[check.table]
        if rule.fails_where is not None:
            row_key = F.col(row_keys[check.table]).cast("string").alias("_key")
            violations_df = (
                df.filter(rule.fails_where)
                .groupBy(row_key, *rule.columns)
                .agg(F.count("*").alias("_rows"))
            )
        elif rule.offenders:
            violations_df = rule.offenders(df, tables).withColumn("_key", F.lit(None))
        else:
            continue
        values = F.array_compact(
            F.array(*(F.col(column).cast("string") for column in rule.columns))
        )
        metadata = map(F.lit, (check.table, rule.kind, ",".join(rule.columns)))
        finding_dfs.append(
            violations_df.select(
                *metadata,
                "_key",
                F.when(F.size(values) > 0, F.array_join(values, ",")),
                "_rows",
            )
        )
    return reduce(DataFrame.union, finding_dfs)


def find_duplicate_keys(fact_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find duplicate values in each of the string ``columns``. ``distinct_rows`` is 1 for exact duplicate rows.

    Duplicate nulls are included. They fail the quality gate but not the declared tests.
    """
    return (
        fact_df.groupBy(*fact_df.columns)
        .agg(F.count("*").alias("copies"))
        .unpivot(["copies", "loaded_at"], list(columns), "column_name", "key_value")
        .groupBy("column_name", "key_value")
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("distinct_rows"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .filter("row_count > 1")
        .withColumn("fails_declared_test", F.isnotnull("key_value"))
    )


def find_orphan_departments(fact_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Find departments in the fact table that are missing from staging.

    ``spelling_of`` holds the staged department that matches after text normalization, if any.
    """
    staged_departments_df = materialize(staged_df.select("department").distinct())
    return (
        fact_df.groupBy("department")
        .agg(
            F.count("*").alias("orphan_rows"),
            F.count_distinct("employee_id").alias("employees"),
        )
        .join(staged_departments_df, "department", "left_anti")
        .withColumn("fails_declared_test", F.isnotnull("department"))
        .join(
            staged_departments_df.toDF("spelling_of"),
            normalize_text("department") == F.col("spelling_of"),
            "left",
        )
    )
