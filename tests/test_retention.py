"""Tests for storage reclamation and employee data erasure: what is deleted from disk and what must be retained."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from rosterlake.plans.erasure import find_due_for_erasure, erase_employees
from rosterlake.sources.tables import SCHEMAS
from rosterlake.storage.warehouse import Warehouse
from tests.deployment import march_date, record


def landed(day: int, *csv_lines: str) -> list[tuple]:
    lineage = "north", "employees_north.csv", datetime(2026, 3, day), march_date(day)
    return [
        (record_id, *line.split(","), *lineage)
        for record_id, line in enumerate(csv_lines, start=100 * day)
    ]


def read_ids_on_disk(table) -> list[str]:
    files = Path(table.folder.path).rglob("*.parquet")
    return sorted(
        str(value)
        for file in files
        for value in pq.ParquetFile(file).read()["employee_id"]
    )


def test_folders_written_by_another_process_are_listed_but_not_reclaimed(
    spark, warehouse, frame
):
    for employee_id in ("first", "second"):
        warehouse.table("s", "t").replace(frame("employee_id string", (employee_id,)))
    reopened = Warehouse(spark, warehouse.folder.path).table("s", "t")
    assert reopened.reclaim() == [] and read_ids_on_disk(reopened) == [
        "first",
        "second",
    ]
    assert reopened.retired_folders() == warehouse.table(
        "s", "t"
    ).reclaim() and read_ids_on_disk(reopened) == ["second"]


def test_erasure_interrupted_after_feed_resumes_for_same_employees(warehouse, frame):
    def make_change(emp_id: str, is_active: bool | None, updated_at: datetime) -> tuple:
        return (
            hash((emp_id, updated_at)),
            emp_id,
            None,
            None,
            updated_at,
            is_active,
            "it",
            Decimal(1),
            "north",
            updated_at,
        )

    now = datetime(2026, 3, 1)
    before_cutoff = datetime(2024, 1, 1)
    cutoff = datetime(2025, 3, 1)
    feed, fact, erasure_log = (
        warehouse.table("personal", name) for name in ("feed", "fact", "erased")
    )
    changes = [
        make_change("Left", False, before_cutoff),
        make_change("lately", False, cutoff),
        make_change("unsure", None, before_cutoff),
    ]
    feed.replace(frame(SCHEMAS["employee_changes"], *changes))
    fact.replace(
        frame("employee_id string", (" LEFT",), ("left",), ("lately",), (None,))
    )

    erase_employees(find_due_for_erasure(feed.read(), now), erasure_log, [feed])
    for expected in ([(0, 0), (2, 1)], [(0, 0), (0, 0)]):
        results = erase_employees(
            find_due_for_erasure(feed.read(), now), erasure_log, [feed, fact]
        )
        assert [(result.rows, result.employees) for result in results] == expected
        assert (read_ids_on_disk(feed), read_ids_on_disk(fact)) == (
            ["lately", "unsure"],
            ["None", "lately"],
        )
        assert [table.version().number for table in (feed, fact, erasure_log)] == [
            2,
            2,
            1,
        ]
