"""Tests for persisted SCD Type 2 history, using a price table unrelated to the employee schema."""

from datetime import datetime

import pytest

from rosterlake.errors import DuplicateKeyError
from rosterlake.operators.snapshot import HistorySpec, HistoryTable, get_versions_as_of
from tests.compare import assert_rows

SPEC = HistorySpec(keys=("shop", "item"), changed_at="priced_at", tracked=("price",))
SOURCE_SCHEMA = "shop int, item string, price int, priced_at timestamp_ntz"


def day(day_of_month: int | None) -> datetime | None:
    return day_of_month and datetime(2026, 3, day_of_month)


@pytest.fixture
def history(warehouse):
    return HistoryTable(warehouse.table("snapshots", "prices"), SPEC)


@pytest.fixture
def snapshot(history, frame):
    """Return a function that snapshots (item, price, day of last change) tuples on a given run day."""
    return lambda run_day, *items: history.snapshot(
        frame(
            SOURCE_SCHEMA,
            *((1, item, price, day(change_day)) for item, price, change_day in items),
        ),
        day(run_day),
    )


def assert_versions(history, *versions):
    expected = [
        (item, price, day(start_day), day(end_day))
        for item, price, start_day, end_day in versions
    ]
    assert_rows(
        history.read().select("item", "price", "valid_from", "valid_to"), *expected
    )


def test_version_closes_only_on_newer_timestamp_or_deleted_key(
    history, snapshot, either_scale
):
    snapshot(
        5,
        *(
            (item, 1, 3)
            for item in ("changed", "silent", "reverted", "undated", "vanished")
        ),
    )
    second_batch = [
        ("changed", 2, 4),
        ("silent", 2, 3),
        ("reverted", 2, 2),
        ("undated", 2, None),
        ("new", 2, 1),
    ]
    assert snapshot(6, *second_batch) == 1
    unchanged = [(item, 1, 3, None) for item in ("silent", "reverted", "undated")]
    expected = [
        *unchanged,
        ("changed", 1, 3, 4),
        ("changed", 2, 4, None),
        ("vanished", 1, 3, 6),
        ("new", 2, 1, None),
    ]
    assert_versions(history, *expected)
    action_counts_df = history.read().groupBy("merge_action").count()
    assert_rows(
        action_counts_df,
        ("kept", 3),
        ("closed_changed", 1),
        ("closed_deleted", 1),
        ("opened", 2),
    )

    folders = history.table.folder.matches("data/*")
    snapshot(6, *second_batch)
    assert history.table.folder.matches(
        "data/*"
    ) == folders and history.version_counts() == (7, 5)
    assert_versions(history, *expected)
    assert_rows(history.read().select("merge_action").distinct(), ("kept",))


def test_intervals_do_not_overlap_with_reinserted_keys_or_future_timestamps(
    history, snapshot
):
    items = [("returns", 1, 1), ("ahead", 1, 20)]
    snapshot(5, *items)
    snapshot(6)
    closed_partitions = history.table.version().public_parts
    snapshot(7, *items)
    reinserted = [("returns", 1, 1, 6), ("returns", 1, 6, None)]
    future_dated = [("ahead", 1, 20, 20), ("ahead", 1, 20, None)]
    assert_versions(history, *reinserted, *future_dated)
    assert closed_partitions.items() <= history.table.version().parts.items()
    assert_rows(
        get_versions_as_of(history.read(), SPEC.keys, day(6)).select(
            "item", "valid_from"
        ),
        ("returns", day(6)),
    )


def test_reinserted_key_starts_at_last_valid_to_without_reading_closed_versions(
    history, snapshot, monkeypatch
):
    snapshot(5, ("returns", 1, 1), ("changes", 1, 1))
    snapshot(6, ("changes", 2, 2))
    original_read = history.table.read
    input_files = []

    def read_and_track_files(*args, **kwargs):
        input_files.extend(original_read(*args, **kwargs).inputFiles())
        return original_read(*args, **kwargs)

    monkeypatch.setattr(history.table, "read", read_and_track_files)
    snapshot(7, ("returns", 1, None), ("changes", 3, 3))
    snapshot(8, ("returns", 1, 1), ("changes", 3, 3))
    assert input_files and not any("state=closed" in file for file in input_files)
    changed = [("changes", 1, 1, 2), ("changes", 2, 2, 3), ("changes", 3, 3, None)]
    assert_versions(history, ("returns", 1, 1, 6), ("returns", 1, 6, None), *changed)


def test_snapshot_supports_existing_history_without_tracked_end_times(
    history, snapshot, frame
):
    schema = f"{SOURCE_SCHEMA}, valid_from timestamp_ntz, valid_to timestamp_ntz, merge_action string, state string"
    history.table.replace_parts(
        frame(schema, (1, "a", 1, day(1), day(1), day(4), "kept", "closed_1")),
        ["state"],
    )
    snapshot(5, ("a", 2, 2))
    assert_versions(history, ("a", 1, 1, 4), ("a", 2, 4, None))


@pytest.mark.parametrize(
    "faulty", [[("a", 1, 3), ("a", 1, 3)], [(None, 1, 3)]], ids=["repeated", "null"]
)
def test_snapshot_rejects_duplicate_or_null_keys(history, snapshot, faulty):
    with pytest.raises(DuplicateKeyError):
        snapshot(4, *faulty)
    snapshot(5, ("a", 1, 3))
    with pytest.raises(DuplicateKeyError):
        snapshot(6, *faulty)
    assert history.table.version().number == 1
