"""Run a suite of data quality checks, isolating errors in individual checks, and report the results."""

import logging
import time
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession

from rosterlake.errors import QualityGateError
from rosterlake.quality import rules
from rosterlake.quality.rules import Rule, Tables, require_columns
from rosterlake.session import run_concurrently

log = logging.getLogger(__name__)

ERROR = "error"
WARN = "warn"

# Sentinel count for a check that couldn't run or never reported. Like any nonzero count, it is a failure.
NO_RESULT = -1

# SQLSTATE classes for deterministic data or query errors, which a retry would not fix.
NON_RETRYABLE_SQLSTATE_CLASSES = ("21", "22", "42")

# Templates for a run's summary: the header and one line per failed check.
SUMMARY_HEADER = "Data quality: %s/%s checks passed."
SUMMARY_LINE = "  - [%s] %s: %s failing row(s) — %s"


@dataclass(frozen=True)
class Check:
    """A named rule applied to a table. A failure is blocking unless the ``severity`` is ``warn``."""

    name: str
    table: str
    rule: Rule
    description: str = ""
    severity: str = ERROR


@dataclass(frozen=True)
class RetryPolicy:
    """Retry count and capped exponential backoff for checks that hit a transient error."""

    count: int = 2
    wait_minutes: float = 2
    max_wait_minutes: float = 15

    def wait_after(self, attempt: int) -> None:
        """Sleep for the backoff delay after the given failed attempt (1-based)."""
        time.sleep(
            60 * min(self.wait_minutes * 2 ** (attempt - 1), self.max_wait_minutes)
        )


IMMEDIATE_RETRY = RetryPolicy(wait_minutes=0)


def sql_check(
    name: str, description: str, table: str, sql: str, severity: str = ERROR
) -> Check:
    """Create a check on ``table`` from a SQL query that counts failures. A null or empty result counts as zero."""
    if severity not in (ERROR, WARN):
        raise ValueError(f"A severity is {ERROR!r} or {WARN!r}, not {severity!r}.")
    return Check(name, table, rules.sql(sql), description, severity)


@dataclass(frozen=True)
class CheckResult:
    """The result of a check's last ``attempt``. If it produced no count, ``cause`` holds the error message."""

    check: Check
    failing_rows: int
    attempt: int = 1
    cause: str | None = None

    @property
    def passed(self) -> bool:
        """Whether the check ran and found no failing rows."""
        return self.failing_rows == 0

    @property
    def blocks(self) -> bool:
        """Whether this result is a failure that must stop the run."""
        return not self.passed and self.check.severity != WARN

    @property
    def answered_on(self) -> int | None:
        """The attempt (1-based) that produced a count, or None if none did."""
        return self.attempt if self.cause is None else None

    def __str__(self) -> str:
        return SUMMARY_LINE % (
            self.check.severity.upper(),
            self.check.name,
            self.failing_rows,
            self.check.description,
        )


@dataclass(frozen=True)
class QualityReport:
    """The results of a check suite, in suite order."""

    results: tuple[CheckResult, ...]

    @property
    def failures(self) -> list[CheckResult]:
        """The results that didn't pass."""
        return [result for result in self.results if not result.passed]

    @property
    def passed_count(self) -> int:
        """The number of checks that passed."""
        return len(self.results) - len(self.failures)

    @property
    def warnings(self) -> list[CheckResult]:
        """The failures with ``warn`` severity, which don't stop the run."""
        return [result for result in self.failures if result.check.severity == WARN]

    @property
    def blocking_failures(self) -> list[CheckResult]:
        """The failures that must stop the run."""
        return [result for result in self.results if result.blocks]

    def totals(self) -> dict[str, int]:
        """Return the check counts, with keys matching the audit table's column names and order."""
        return {
            "total_checks": len(self.results),
            "passed": self.passed_count,
            "blocking_failures": len(self.blocking_failures),
            "warnings": len(self.warnings),
        }

    def failing_rows(self) -> dict[str, int]:
        """Return the failing row counts, keyed by check name."""
        return {result.check.name: result.failing_rows for result in self.results}

    def summary(self) -> str:
        """Format a summary for logs and alerts, with one line per failure."""
        return "\n".join(
            [
                SUMMARY_HEADER % (self.passed_count, len(self.results)),
                *map(str, self.failures),
            ]
        )

    def enforce(self) -> None:
        """Raise ``QualityGateError`` if there are any blocking failures."""
        if self.blocking_failures:
            raise QualityGateError(self.summary())


def run_checks(
    spark: SparkSession,
    checks: Sequence[Check],
    tables: Tables,
    retries: RetryPolicy = IMMEDIATE_RETRY,
) -> QualityReport:
    """Run every check. A check that raises an error is recorded as ``NO_RESULT`` and doesn't stop the others.

    Non-retryable errors are recorded immediately, and transient errors only after all ``retries`` are exhausted.
    All row and aggregate rules on a table share one scan, and scans and queries run concurrently.
    """
    query_groups, scan_groups = [], defaultdict(list)
    for check in checks:
        if check.rule.query:
            query_groups.append([check])
        else:
            scan_groups[check.table].append(check)
    result_groups = run_concurrently(
        spark,
        [
            partial(_run_check_group, group, tables, retries)
            for group in (*query_groups, *scan_groups.values())
        ],
    )
    results_by_check = {
        result.check: result for group in result_groups for result in group
    }
    report = QualityReport(tuple(results_by_check[check] for check in checks))
    level = (
        logging.ERROR
        if report.blocking_failures
        else logging.WARNING if report.warnings else logging.INFO
    )
    log.log(level, "%s", report.summary())
    return report


def _run_check_group(
    checks: list[Check], tables: Tables, retries: RetryPolicy, attempt: int = 1
) -> list[CheckResult]:
    """Run a group of checks in one query. On error, run them individually so only those that raise are retried."""
    try:
        counts = _build_count_query(checks, tables).first() or [None]
        return [
            CheckResult(check, int(count or 0), attempt)
            for check, count in zip(checks, counts, strict=False)
        ]
    except Exception as error:
        if len(checks) > 1:
            return [
                result
                for check in checks
                for result in _run_check_group([check], tables, retries)
            ]
        non_retryable = _is_non_retryable(error)
        cause = str(error).strip().partition("\n")[0] or repr(error)
    log.warning(
        "Check %s gave no count on attempt %s: %s", checks[0].name, attempt, cause
    )
    if non_retryable or attempt > retries.count:
        return [CheckResult(checks[0], NO_RESULT, attempt, cause)]
    retries.wait_after(attempt)
    return _run_check_group(checks, tables, retries, attempt + 1)


def _is_non_retryable(error: Exception) -> bool:
    """Return whether the error is caused by the check or the data, rather than by the cluster or storage."""
    if isinstance(error, AnalysisException | LookupError | TypeError | ValueError):
        return True
    return isinstance(error, PySparkException) and (
        error.getSqlState() or ""
    ).startswith(NON_RETRYABLE_SQLSTATE_CLASSES)


def _build_count_query(checks: list[Check], tables: Tables) -> DataFrame:
    """Build a query whose first row starts with the failing row count of each check."""
    first_check = checks[0]
    if first_check.table not in tables:
        raise ValueError(f"There is no table {first_check.table!r}.")
    df = tables[first_check.table]
    for check in checks:
        require_columns(df, check.rule.columns)
    if first_check.rule.query:
        return first_check.rule.query(df, tables)
    return df.select(*(check.rule.count() for check in checks))
