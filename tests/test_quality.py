"""Tests for data quality rules, the check runner, the quality gate and the audit trail."""

from datetime import date, datetime, timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rosterlake.errors import QualityGateError
from rosterlake.functions.times import utc_now
from rosterlake.quality import audit, failures, rules
from rosterlake.quality.checks import (
    NO_RESULT,
    WARN,
    Check,
    RetryPolicy,
    run_checks,
    sql_check,
)
from rosterlake.quality.configured import run_configured_checks
from rosterlake.quality.gate import run_audited_checks, run_gate
from rosterlake.quality.suggestions import KNOWN_VALUES, suggest_checks
from rosterlake.sources.tables import SCHEMAS
from tests.compare import assert_rows

NOW = datetime(2026, 3, 2)
FACT_SCHEMA = """
    employee_id string, hire_date date, department string, salary int, years_of_service int, loaded_at timestamp_ntz"""


@pytest.fixture
def count_failures(spark, frame):
    """Return a function that runs rules on a small people table and lists their failing row counts in order."""
    people = [
        ("a", "it", 1),
        ("a", "hr", -1),
        ("b", None, None),
        (None, "hr", 0),
        (None, "it", 5),
    ]
    tables = {
        "people": frame("id string, team string, pay int", *people),
        "teams": frame("name string", ("it",), ("it",), (None,)),
    }

    def count_failing_rows(*selected_rules: rules.Rule) -> list[int]:
        report = run_checks(
            spark, [Check("check", "people", rule) for rule in selected_rules], tables
        )
        return [result.failing_rows for result in report.results]

    return count_failing_rows


@pytest.fixture
def marts(frame):
    """Return a factory for marts that are valid by default, with overridable salary and load time."""
    return lambda salary=1, loaded_at=NOW: {
        "fact": frame(
            FACT_SCHEMA, ("E1", date(2026, 3, 2), "it", salary, 0, loaded_at)
        ),
        "dim": frame("department string", ("it",)),
        "headcount": frame("headcount int", (1,)),
    }


@pytest.fixture
def audit_table(warehouse):
    return warehouse.table("quality", "check_runs")


def test_nulls_pass_row_rules_other_than_not_null(count_failures):
    row_rules = (
        rules.not_null("id"),
        rules.non_negative("pay"),
        rules.accepted_values("team", ["it", None]),
    )
    assert count_failures(
        *row_rules, rules.accepted_values("team", []), rules.not_empty()
    ) == [2, 1, 2, 4, 0]


def test_null_keys_fail_only_when_nulls_fail_is_set(count_failures):
    unique_rules = [
        rules.unique("id"),
        rules.unique("id", nulls_fail=True),
        rules.unique("id", "team"),
    ]
    fk_rules = [
        rules.relationships("team", "teams", "name", nulls_fail=nulls_fail)
        for nulls_fail in (False, True)
    ]
    assert count_failures(*unique_rules, *fk_rules) == [1, 2, 0, 2, 3]


def test_check_error_does_not_block_other_checks_in_same_scan(count_failures):
    divide_by_zero = rules.Rule("ratio", fails_where=1 / F.col("pay") > 1)
    invalid_rules = [
        rules.not_null("absent"),
        rules.not_null("ID"),
        rules.non_negative("team"),
        divide_by_zero,
    ]
    assert count_failures(*invalid_rules, rules.not_null("pay")) == [NO_RESULT] * 4 + [
        1
    ]


def test_sql_checks_use_first_value_as_failure_count(count_failures):
    statements = [
        "SELECT count(*), 99 FROM people WHERE team != '{it}';",
        "WITH low AS (SELECT * FROM people WHERE pay < 0) SELECT count(*) FROM low -- a comment",
        "SELECT max(pay) FROM people WHERE false",
        "SELECT 1 FROM teams WHERE false",
    ]
    assert count_failures(*map(rules.sql, statements)) == [4, 1, 0, 0]


def test_sql_checks_cannot_write(spark, count_failures, tmp_path):
    statements = [
        "CREATE SCHEMA made_by_check",
        f"INSERT OVERWRITE DIRECTORY '{tmp_path}/out' USING csv SELECT 1",
    ]
    assert count_failures(*map(rules.sql, statements)) == [NO_RESULT, NO_RESULT]
    assert (
        not spark.catalog.databaseExists("made_by_check")
        and not (tmp_path / "out").exists()
    )


def test_configured_suite_supports_custom_rule_types(frame):
    def max_length(column, args):
        return rules.Rule(
            "max_length",
            {column: StringType},
            fails_where=F.length(column) > int(args[0]),
        )

    suite_df = frame(
        SCHEMAS["quality_checks"],
        (1, "short", "", "warn", "teams", "name", "max_length", ["2"]),
        (2, "no limit", "", "warn", "teams", "name", "max_length", None),
        (3, "unsafe", "", "error", "teams", "name) OR (true", "not_null", []),
    )
    results_df = run_configured_checks(
        suite_df,
        {"teams": frame("name string", ("it",), ("sales",))},
        {"max_length": max_length},
    )
    assert_rows(
        results_df.select("check_id", "failing_rows"),
        (1, 1),
        (2, NO_RESULT),
        (3, NO_RESULT),
    )


def test_gate_writes_audit_row_before_raising(marts, audit_table):
    assert not run_gate(marts(), audit_table, "clean", NOW).failures
    with pytest.raises(
        QualityGateError,
        match=r"9/10 checks passed.\n  - \[ERROR\] fct_active__salary_non_negative",
    ):
        run_gate(marts(salary=-1), audit_table, "negative", NOW)
    assert_rows(
        audit_table.read(), ("clean", NOW, 10, 10, 0, 0), ("negative", NOW, 10, 9, 1, 0)
    )


def test_gate_defaults_to_current_time_and_does_not_block_on_warnings(
    marts, audit_table
):
    report = run_gate(
        marts(loaded_at=utc_now() - timedelta(hours=24)), audit_table, "stale"
    )
    assert [result.check.name for result in report.warnings] == [
        "fct_active__freshness"
    ]


def test_missing_mart_fails_only_dependent_checks(marts, audit_table):
    marts_without_dim = {name: df for name, df in marts().items() if name != "dim"}
    report = run_gate(marts_without_dim, audit_table, "partial", NOW, enforce=False)
    assert [result.failing_rows for result in report.failures] == [NO_RESULT, NO_RESULT]


def test_stored_results_summary_matches_live_report(spark, frame):
    checks = [
        sql_check("a", "First.", "t", "SELECT 0"),
        sql_check("b", "100% sure.", "t", "SELECT 1200", WARN),
    ]
    report = run_checks(spark, checks, {"t": frame("n int")})
    check_rows = [
        (check_id, check.name, check.description, check.severity)
        for check_id, check in enumerate(checks)
    ]
    suite_df = frame(
        "check_id int, check_name string, description string, severity string",
        *check_rows,
    )
    results_df = frame(
        SCHEMAS["check_results"], (1, "run", 0, None, NOW), (2, "run", 1, 1200, NOW)
    )
    assert_rows(
        audit.build_run_summaries(audit.get_final_results(results_df), suite_df),
        ("run", report.summary()),
    )


def test_append_new_runs_is_idempotent_and_preserves_existing_rows(audit_table, frame):
    existing, first, second = [
        (run_id, NOW, i, 0, 0, 0) for i, run_id in enumerate(["x", "x", "y"])
    ]
    audit_table.append(
        frame(SCHEMAS["check_runs"], existing, existing), audit.EARLIER_RUNS_LOAD
    )
    existing_files = set(audit_table.read().inputFiles())
    assert audit.append_new_runs(audit_table, frame(SCHEMAS["check_runs"], first)) == 1
    assert (
        audit.append_new_runs(audit_table, frame(SCHEMAS["check_runs"], first, second))
        == 1
    )
    assert_rows(audit_table.read(), existing, existing, first, second)
    assert existing_files < set(audit_table.read().inputFiles())


def test_each_row_is_either_published_or_quarantined(warehouse, frame):
    published = warehouse.table("marts", "people")
    quarantine = warehouse.table("quarantine", "people")
    row_rules = {"named": rules.not_null("name"), "paid": rules.non_negative("pay")}
    people_df = frame("name string, pay int", ("a", None), ("b", -1), (None, -1))
    assert failures.publish_or_quarantine(
        people_df, row_rules, published, quarantine
    ) == [1, 2]
    assert_rows(published.read(), ("a", None))
    assert_rows(quarantine.read(), ("b", -1, "paid"), (None, -1, "named,paid"))


def test_only_transient_check_errors_are_retried_before_audit(
    warehouse, frame, monkeypatch
):
    def make_flaky_check(error_count: int) -> Check:
        exprs = iter([F.raise_error("made-up timeout")] * error_count + [F.lit(0)])
        return Check(
            f"breaks_{error_count}",
            "t",
            rules.Rule("shaky", query=lambda df, _: df.select(next(exprs))),
        )

    delays = []
    runs_table = warehouse.table("quality", "check_runs")
    monkeypatch.setattr(
        "rosterlake.quality.checks.time", SimpleNamespace(sleep=delays.append)
    )
    invalid_checks = [
        Check("absent", "t", rules.not_null("absent")),
        sql_check("by_zero", "", "t", "SELECT 1 / n FROM t"),
    ]
    suite = [make_flaky_check(1), make_flaky_check(5), *invalid_checks]
    tables = {"t": frame("n int", (0,))}
    report = run_audited_checks(
        suite, tables, runs_table, "run", NOW, RetryPolicy(count=4)
    )
    outcomes = [(result.failing_rows, result.attempt) for result in report.results]
    assert outcomes == [(0, 2), (NO_RESULT, 5), (NO_RESULT, 1), (NO_RESULT, 1)]
    assert sorted(seconds / 60 for seconds in delays) == [2, 2, 4, 8, 15]
    assert_rows(runs_table.read(), ("run", NOW, 4, 1, 3, 0))


def test_suggested_checks_pass_on_typical_data_and_fail_on_bad_data(frame):
    schema = "run_date date, id string, team string, pay int, is_active boolean, hired date, changed timestamp_ntz"

    def make_person(day: int, n: int) -> tuple:
        pay = 100 + n if n > day else None
        hired = date(1980 + n % 45, 1, 2)
        return (
            date(2026, 3, day),
            f"E{n}",
            f"team {n % 150}",
            pay,
            n > 9,
            hired,
            NOW - timedelta(days=n + 1),
        )

    def make_batch(day: int) -> list[tuple]:
        return [make_person(day, n) for n in range(450)]

    suggestions = suggest_checks(
        frame(schema, *make_batch(1), *make_batch(2)), "people"
    )

    def get_failed_checks(rows: list[tuple]) -> set[str]:
        tables = {
            "people": frame(schema, *rows),
            KNOWN_VALUES: suggestions.known_values,
        }
        results = run_configured_checks(suggestions.suite, tables).collect()
        assert NO_RESULT not in {result.failing_rows for result in results}
        return {result.check_name for result in results if not result.passed}

    assert get_failed_checks(make_batch(3)) == set()
    bad_values = False, date(1970, 1, 1), datetime(2099, 1, 1)
    assert get_failed_checks(
        [
            (date(2026, 3, 4), "E1", "team 150", [None, -1][n % 2], *bad_values)
            for n in range(100)
        ]
    ) == {
        "table_row_count_between",
        "id_unique",
        "team_relationships",
        "pay_max_null_share",
        "pay_non_negative",
        "pay_mostly_between",
        "is_active_max_false_share",
        "hired_plausible_time",
        "changed_plausible_time",
    }
