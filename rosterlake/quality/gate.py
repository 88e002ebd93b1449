"""Quality gate that independently validates the published marts and writes an audit row for every run."""

import logging
from collections.abc import Sequence
from datetime import datetime, timedelta

from rosterlake.functions.times import utc_now
from rosterlake.quality.checks import (
    IMMEDIATE_RETRY,
    WARN,
    Check,
    QualityReport,
    RetryPolicy,
    run_checks,
)
from rosterlake.quality.rules import (
    Tables,
    fresh,
    non_negative,
    not_after,
    not_empty,
    not_null,
    relationships,
    unique,
)
from rosterlake.session import create_local_df
from rosterlake.sources.tables import SCHEMAS
from rosterlake.storage.warehouse import Table

log = logging.getLogger(__name__)

MAX_MART_AGE = timedelta(hours=24)


def build_mart_checks(
    as_of: datetime, max_age: timedelta = MAX_MART_AGE
) -> list[Check]:
    """Build the gate checks for ``fact``, ``dim`` and ``headcount``.

    Unlike the declared tests, the uniqueness and referential integrity checks include null keys.
    """
    return [
        Check(
            "fct_active__employee_id_not_null",
            "fact",
            not_null("employee_id"),
            "Each fact row names an employee.",
        ),
        Check(
            "fct_active__employee_id_unique",
            "fact",
            unique("employee_id", nulls_fail=True),
            "An employee has one fact row.",
        ),
        Check(
            "fct_active__salary_non_negative",
            "fact",
            non_negative("salary"),
            "Salaries are zero or more.",
        ),
        Check(
            "fct_active__no_future_hire_dates",
            "fact",
            not_after("hire_date", as_of.date()),
            "Everyone in the fact has started.",
        ),
        Check(
            "fct_active__years_of_service_non_negative",
            "fact",
            non_negative("years_of_service"),
            "Tenure is zero or more.",
        ),
        Check(
            "fct_active__department_referential_integrity",
            "fact",
            relationships("department", "dim", "department", nulls_fail=True),
            "The dimension knows each fact row's department.",
        ),
        Check(
            "dim_departments__department_unique",
            "dim",
            unique("department", nulls_fail=True),
            "No department is in the dimension twice.",
        ),
        Check(
            "headcount__non_negative",
            "headcount",
            non_negative("headcount"),
            "Headcounts are zero or more.",
        ),
        Check("fct_active__not_empty", "fact", not_empty(), "The fact has rows.", WARN),
        Check(
            "fct_active__freshness",
            "fact",
            fresh("loaded_at", as_of, max_age),
            f"A fact row was written in the last {max_age / timedelta(hours=1):g} hours.",
            WARN,
        ),
    ]


def run_gate(
    marts: Tables,
    audit_table: Table,
    run_id: str,
    as_of: datetime | None = None,
    max_age: timedelta = MAX_MART_AGE,
    custom_checks: Sequence[Check] = (),
    enforce: bool = True,
    retries: RetryPolicy = IMMEDIATE_RETRY,
) -> QualityReport:
    """Run the built-in checks and ``custom_checks`` on the marts, and append the run's audit row.

    The reference time ``as_of`` defaults to the start of this call. The audit write is idempotent per ``run_id``.

    Raises:
        QualityGateError: if ``enforce`` is set and an ``error`` check failed. The audit row is written first.
    """
    as_of = as_of or utc_now()
    report = run_audited_checks(
        [*build_mart_checks(as_of, max_age), *custom_checks],
        marts,
        audit_table,
        run_id,
        as_of,
        retries,
    )
    if enforce:
        report.enforce()
    return report


def run_audited_checks(
    checks: Sequence[Check],
    tables: Tables,
    audit_table: Table,
    run_id: str,
    as_of: datetime,
    retries: RetryPolicy = IMMEDIATE_RETRY,
) -> QualityReport:
    """Run ``checks`` and append one audit row after all retries have finished."""
    report = run_checks(audit_table.spark, checks, tables, retries)
    for result in filter(lambda result: result.cause, report.results):
        log.error(
            "Run %s: %s gave up on attempt %s: %s",
            run_id,
            result.check.name,
            result.attempt,
            result.cause,
        )
    audit_row = (run_id, as_of, *report.totals().values())
    audit_table.append(
        create_local_df(audit_table.spark, [audit_row], SCHEMAS["check_runs"]),
        load_id=run_id,
    )
    return report
