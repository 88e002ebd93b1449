"""Tests for report queries, using small synthetic datasets and hand-computed expected results."""

from datetime import date, datetime
from decimal import Decimal
from itertools import count

import pytest

from rosterlake.marts.targets import audit_targets
from rosterlake.registry import discover_queries
from rosterlake.sources.tables import SCHEMAS
from tests.compare import assert_rows
from tests.odd_data import write_tables

parse_timestamp = datetime.fromisoformat
parse_date = date.fromisoformat


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a named query against the given tables."""
    return lambda name, **tables: discover_queries()[name](
        spark, write_tables(tmp_path, tables)
    )


@pytest.fixture
def change():
    """Return a factory for change feed rows with ids starting at 1. The received time defaults to the update time."""
    change_ids = count(1)

    def make_change(
        employee_id,
        made,
        active=True,
        team="it",
        pay=365,
        received=None,
        hired="2020-01-01",
    ):
        record = (
            employee_id,
            None,
            parse_date(hired),
            made and parse_timestamp(made),
            active,
            team,
            Decimal(pay),
        )
        return next(change_ids), *record, "north", parse_timestamp(received or made)

    return make_change


def day(day_of_month: int | None) -> datetime | None:
    return day_of_month and datetime(2023, 1, day_of_month)


def version(
    version_id: int, start_day: int, end_day: int | None, team: str = "it"
) -> tuple:
    return (
        version_id,
        "a",
        None,
        team,
        None,
        True,
        day(start_day),
        day(start_day),
        day(end_day),
    )


def landed(
    record_id: int,
    employee_id: str,
    made="2026-1-1 8:00:00",
    active="true",
    pay="5",
    hired="2020-1-1",
) -> tuple:
    lineage = (
        "north",
        "employees_north.csv",
        parse_timestamp("2026-01-06"),
        parse_date("2026-01-06"),
    )
    return (
        record_id,
        employee_id,
        f"{employee_id}@x.example",
        hired,
        made,
        active,
        "it",
        pay,
        *lineage,
    )


FAULTY_HISTORY = [
    version(1, 1, 5),
    version(2, 3, 4),
    version(3, 5, 7),
    version(4, 8, 8),
    version(5, 9, None),
    version(6, 12, None),
]


def test_payroll_cost_uses_latest_record_per_day(report, change):
    changes = [
        change("a", "2024-01-30 23:00"),
        change("a", "2024-02-03 08:00", team="hr", pay=999),
        change("a", "2024-02-03 08:00", team="hr", pay=730),
        change("a", "2024-02-06 17:00", active=False),
        change("b", "2024-02-28", pay=1095),
        change("b", "2024-03-01", pay=-1),
    ]
    assert_rows(
        report("payroll_cost_monthly", employee_changes=changes),
        (parse_date("2024-01-01"), "it", 2, 1, 2.0, 2 / 31),
        (parse_date("2024-02-01"), "it", 4, 2, 8.0, 4 / 29),
        (parse_date("2024-02-01"), "hr", 3, 1, 6.0, 3 / 29),
    )


def test_rehire_counts_as_retained_in_original_cohort(report, change):
    changes = [
        change("a", "2025-10-05", hired="2025-10-05"),
        change("a", "2025-11-01", active=False, hired="2025-10-05"),
        change("a", "2025-12-31", hired="2025-10-05"),
        change("entered late", "2025-12-01", hired="2025-10-31"),
        change("before the feed", "2025-12-01", hired="2023-12-31"),
    ]
    expected = [
        (parse_date("2025-10-01"), month, 2, retained, retained / 2)
        for month, retained in enumerate([2, 1, 2])
    ]
    assert_rows(report("hire_cohort_retention", employee_changes=changes), *expected)


def test_headcount_projection_applies_prior_year_exit_rate(report, change):
    changes = [
        change("stays", "2024-06-01"),
        change("goes", "2024-06-01"),
        change("goes", "2025-04-15", active=False),
    ]
    # One of the 12 + 4 monthly transitions starting in the department was an exit.
    expected = [("it", month, (15 / 16) ** month) for month in range(1, 13)]
    assert_rows(report("headcount_projection", employee_changes=changes), *expected)


def test_late_transfer_restates_both_departments_until_received(report, change):
    changes = [
        change("a", "2024-01-05"),
        change("a", "2024-02-20", team="hr", received="2024-04-01"),
    ]
    months = [parse_date("2024-02-01"), parse_date("2024-03-01")]
    expected = [
        (month, *counts)
        for month in months
        for counts in (("it", 1, 0, -1), ("hr", 0, 1, 1))
    ]
    assert_rows(report("headcount_restatements", employee_changes=changes), *expected)


def test_employment_spell_spans_active_record_to_next_inactive_record(report, change):
    changes = [
        change("a", "2024-01-01", active=False),
        change("a", "2024-01-02"),
        change("a", "2024-01-03", active=None, team="skipped"),
        change("a", "2024-01-04", team="hr"),
        change("a", "2024-01-05 23:00", active=False, team="none"),
        change("a", "2024-01-06", active=False),
        change("a", "2024-01-08 01:00"),
        change("never active", "2024-01-01", active=False),
    ]
    assert_rows(
        report("employment_spells", employee_changes=changes),
        (
            "a",
            1,
            parse_timestamp("2024-01-02"),
            parse_timestamp("2024-01-05 23:00"),
            2,
            None,
        ),
        ("a", 2, parse_timestamp("2024-01-08 01:00"), None, 1, 3),
    )


def test_reports_late_changes_at_or_below_prior_day_watermark(report, change):
    watermark = "2024-01-10 12:00"
    changes = [
        change("a", watermark),
        change("same day", "2024-01-01", received="2024-01-10 13:00"),
        change("a", "2024-01-10 11:00", received="2024-01-11"),
        change("tied", watermark, received="2024-01-11"),
        change("inactive", "2024-01-01", active=False, received="2024-01-11"),
        change("newer", "2024-01-10 12:01", received="2024-01-11"),
    ]
    assert_rows(
        report("late_changes_below_mark", employee_changes=changes * 2),
        (
            3,
            "a",
            parse_timestamp("2024-01-10 11:00"),
            parse_timestamp(watermark),
            3600,
            True,
        ),
        (4, "tied", parse_timestamp(watermark), parse_timestamp(watermark), 0, False),
    )


def test_failure_streak_requires_two_consecutive_failures_after_retries(report):
    counts = [
        ("r1", 3),
        ("r2", 7),
        ("r3", None),
        ("r4", 1),
        ("r5", 9),
        ("r5", 0),
        ("r6", -1),
        ("r7", 2),
    ]
    results = [
        (i, run_id, 1, failing_rows, day(i))
        for i, (run_id, failing_rows) in enumerate(counts, start=1)
    ]
    suite = [(1, "filled", "", "error", None, None, None, None)]
    assert_rows(
        report("check_failure_streaks", check_results=results, quality_checks=suite),
        (1, "r1", "filled", day(1), 2, 7, day(3)),
        (1, "r6", "filled", day(7), 2, 2, None),
    )


def test_compaction_merges_only_contiguous_identical_versions(report):
    versions = [
        version(1, 1, 2),
        version(2, 2, 3),
        version(3, 4, 5),
        version(4, 5, 6, "hr"),
        version(5, 6, None, "hr"),
    ]
    compacted_df = report("history_compaction", stored_versions=versions)
    assert_rows(
        compacted_df.select(
            "version_id", "department", "valid_from", "valid_to", "versions_merged"
        ),
        (1, "it", day(1), day(3), 2),
        (3, "it", day(4), day(5), 1),
        (4, "hr", day(5), None, 2),
    )


def test_history_audit_reports_each_integrity_violation(report):
    findings_df = report(
        "history_integrity_audit", stored_versions=FAULTY_HISTORY
    ).select("version_id", "finding")
    assert_rows(
        findings_df,
        (2, "overlap"),
        (4, "empty_interval"),
        (5, "gap"),
        (5, "extra_open"),
        (6, "overlap"),
    )


def test_history_repair_truncates_overlaps_at_next_version_start(report):
    repaired_df = report("history_repair", stored_versions=FAULTY_HISTORY)
    expected = [
        (1, day(3), True),
        (2, day(4), False),
        (3, day(7), False),
        (5, day(12), True),
        (6, None, False),
    ]
    assert_rows(
        repaired_df.select("version_id", "valid_to", "was_shortened"), *expected
    )


def test_load_reconciliation_assigns_one_outcome_per_record(report):
    records = [
        landed(1, "a"),
        landed(2, "a"),
        landed(3, "b", made="soon"),
        landed(4, "c", active="no"),
        landed(5, "d", active="perhaps"),
        landed(6, "e", pay="much"),
        landed(7, "f", pay="-1"),
    ]
    reconciliation_df = report("load_reconciliation", landed_employees=records)
    assert_rows(
        reconciliation_df, (parse_date("2026-01-06"), "north", 7, 1, 1, 2, 1, 1, 1)
    )


def test_declared_test_failures_identify_failing_rows(report):
    records = [
        landed(1, "sound"),
        landed(2, "early", hired="2026-1-8"),
        landed(3, "owes", pay="-1"),
    ]
    assert_rows(
        report(
            "declared_test_failures",
            landed_employees=records,
            department_targets=[("it", 5, -2)],
        ),
        ("targets", "non_negative", "target_headcount", "it", "-2", 1),
        ("staging", "non_negative", "salary", "owes", "-1.000000", 1),
        ("fact", "no_future_hires", "hire_date", "early", "2026-01-08", 1),
    )


def test_targets_are_audited_against_employees(frame):
    targets = [
        (" IT", 1, 1),
        ("it", 2, 2),
        ("hr", None, 1),
        ("sales", 1, 0),
        ("closed", -1, 1),
        (None, 1, 1),
    ]
    employees_df = frame(
        "department string", ("it",), ("it",), ("hr",), ("sales",), ("new",)
    )
    assert_rows(
        audit_targets(frame(SCHEMAS["department_targets"], *targets), employees_df),
        ("it", 2, 2, 4, "fan_out"),
        ("hr", 1, 1, 1, "bad_value"),
        ("sales", 1, 1, 1, "ok"),
        ("closed", 1, 0, 0, "unused"),
        ("new", 0, 1, 1, "no_target"),
    )
