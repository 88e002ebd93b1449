"""Erasure of former employees' records from stored tables once the retention period has expired."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.text import normalize_text
from rosterlake.functions.times import timestamp_ntz_literal
from rosterlake.history.feed import current_records
from rosterlake.operators.joins import Lookup
from rosterlake.session import run_concurrently
from rosterlake.storage.warehouse import Table

log = logging.getLogger(__name__)

RETENTION_DAYS = 365


@dataclass(frozen=True)
class Erased:
    """The result of one erasure on a table. ``left_over`` lists superseded files written by an earlier process."""

    rows: int
    employees: int
    left_over: list[str]


def person_key() -> Column:
    """Hash the trimmed, case-normalized ``employee_id`` so that the erasure ledger contains no raw IDs."""
    return F.sha2(normalize_text("employee_id"), 256).alias("person_key")


def find_due_for_erasure(
    changes: DataFrame, as_of: datetime, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Return the ``person_key`` of each employee whose latest record is inactive and older than ``retention_days``."""
    is_expired = F.col("updated_at") < timestamp_ntz_literal(
        as_of - timedelta(days=retention_days)
    )
    return (
        current_records(changes)
        .filter(~F.col("is_active") & is_expired)
        .select(person_key())
        .distinct()
    )


def erase_employees(
    due_keys: DataFrame, ledger: Table, tables: Sequence[Table]
) -> list[Erased]:
    """Erase everyone in ``due_keys`` or the ``ledger`` from the tables, and delete the files that held their rows.

    Keys are appended to the ``ledger`` first, because erasing them from the feed also removes the records that made
    them due. A restart therefore completes the erasure for the same employees, and reruns are idempotent.
    """
    new_keys = (
        due_keys.join(ledger.read(), "person_key", "left_anti")
        if ledger.exists()
        else due_keys
    )
    if not ledger.exists() or not new_keys.isEmpty():
        ledger.append(new_keys)
    people = Lookup.measure(ledger.read())
    return run_concurrently(
        ledger.spark, [partial(_erase_from_table, table, people) for table in tables]
    )


def _erase_from_table(table: Table, people: Lookup) -> Erased:
    def join_erasure_keys(how: str, df: DataFrame) -> DataFrame:
        return people.join(df.select("*", person_key()), ["person_key"], how).drop(
            "person_key"
        )

    counts = F.count("*"), F.count_distinct(normalize_text("employee_id"))
    row_count, employee_count = (
        join_erasure_keys("left_semi", table.read()).select(*counts).first()
    )
    if row_count:
        table.rewrite_files(
            partial(join_erasure_keys, "left_semi"),
            partial(join_erasure_keys, "left_anti"),
        )
    table.reclaim()
    if stale_folders := table.retired_folders():
        log.warning(
            "Erased rows of %s may remain until these are deleted: %s",
            table,
            stale_folders,
        )
    return Erased(row_count, employee_count, stale_folders)
