"""Tests that streaming jobs match batch results regardless of batching, arrival order and restarts."""

import os
from datetime import date, datetime
from decimal import Decimal

import pytest
from rosterlake.sources.tables import SCHEMAS, stream_table
from rosterlake.streaming import queries, sinks
from rosterlake.streaming.changes import (
    StreamingFact,
    StreamingHeadcount,
    StreamingHistory,
)
from tests.compare import assert_rows
from tests.odd_data import write_table
from tests.scale import get_physical_plan


def make_change_record(
    change_id: int, day: int, department: str = "it", is_active: bool = True
) -> tuple:
    timestamp = datetime(2026, 3, day)
    return (
        change_id,
        "E1",
        None,
        date(2020, 5, 17),
        timestamp,
        is_active,
        department,
        Decimal(1),
        "north",
        timestamp,
    )


def test_late_change_does_not_reactivate_terminated_employee(
    spark, warehouse, tmp_path
):
    for index, row in enumerate(
        [
            make_change_record(1, 1),
            make_change_record(3, 9, is_active=False),
            make_change_record(2, 5),
        ]
    ):
        write_table(
            tmp_path / "employee_changes.parquet" / f"{index}.parquet",
            "employee_changes",
            [row],
        )
    fact = StreamingFact(warehouse.table("live", "fact"))
    fact.follow(stream_table(spark, str(tmp_path), "employee_changes", max_bytes=1))
    assert fact.table.folder.matches("checkpoint/commits/2")
    assert_rows(fact.read(datetime(2026, 4, 1)))


def test_restart_between_headcount_and_fact_writes_does_not_double_count(
    warehouse, frame, monkeypatch
):
    headcount = StreamingHeadcount(
        warehouse.table("live", "headcount"),
        StreamingFact(warehouse.table("live", "fact")),
    )
    hire_df, first_transfer_df, second_transfer_df = (
        frame(SCHEMAS["employee_changes"], make_change_record(n, n, f"team {n}"))
        for n in (1, 2, 3)
    )
    headcount.apply(hire_df, 0)
    with monkeypatch.context() as patch:
        patch.setattr(headcount.fact, "apply", lambda batch: None)
        headcount.apply(first_transfer_df, 1)
    headcount.apply(first_transfer_df, 1)
    headcount.apply(second_transfer_df, 2)
    assert_rows(headcount.table.read(), (date(2020, 5, 1), "team 3", 1))


def test_late_change_splits_validity_interval_and_correction_replaces_version(
    warehouse, frame
):
    history = StreamingHistory(warehouse.table("live", "history"))
    for batch in [
        [make_change_record(1, 1, "a"), make_change_record(5, 9, "c")],
        [
            make_change_record(6, 5, "b"),
            make_change_record(7, 1, "A"),
            make_change_record(4, 9, "x"),
        ],
    ]:
        history.apply(frame(SCHEMAS["employee_changes"], *batch))
    versions_df = history.read().selectExpr(
        "department", "day(valid_from)", "day(valid_to)"
    )
    assert_rows(versions_df, ("A", 1, 5), ("b", 5, 9), ("c", 9, None))


def test_small_batches_are_appended_until_compaction_threshold(spark, warehouse, frame):
    table = warehouse.table("live", "prices")
    prices = sinks.UpsertTable(table, ["item"], ["time"])
    for time, batch_size, expected_row_count in [
        (1, 100, 100),
        (2, 10, 110),
        (0, 10, 120),
        (3, 5, 100),
    ]:
        prices.upsert(
            frame("item int, time int", *((item, time) for item in range(batch_size)))
        )
        assert table.row_count() == expected_row_count
        table.expose()
        assert_rows(spark.table(str(table)), *prices.read().collect())
    assert_rows(prices.read().groupBy("time").count(), (3, 5), (2, 5), (1, 90))


def test_views_exclude_superseded_rows_and_tombstones(
    spark, warehouse, frame, monkeypatch
):
    monkeypatch.setattr(sinks, "COMPACT_AT_GROWTH", 10)
    fact = StreamingFact(warehouse.table("viewed", "fact"))
    history = StreamingHistory(warehouse.table("viewed", "history"))
    for job in (fact, history):
        for row in (
            make_change_record(1, 1),
            make_change_record(2, 2, is_active=False),
        ):
            job.apply(frame(SCHEMAS["employee_changes"], row))
        job.table.expose()
    assert (
        spark.table("viewed.fact").collect() == []
        and "removed" not in spark.table("viewed.fact").columns
    )
    assert_rows(
        spark.table("viewed.history").selectExpr("day(valid_from)", "day(valid_to)"),
        (1, 2),
        (2, None),
    )


def test_small_batch_key_filters_are_pushed_down_to_scan(warehouse, frame, monkeypatch):
    prices = sinks.UpsertTable(warehouse.table("live", "prices"), ["item"], ["time"])
    prices.upsert(frame("item int, time int", *((item, 1) for item in range(100))))
    for max_listed_keys, expected_filters in [
        (2, "In(item, [3,7])"),
        (1, "GreaterThanOrEqual(item,3), LessThanOrEqual(item,7)"),
    ]:
        monkeypatch.setattr(sinks, "MAX_LISTED_KEYS", max_listed_keys)
        matched_df = prices.read_matching(frame("item int", (3,), (7,)), ["item"])
        assert expected_filters in get_physical_plan(matched_df)
        assert_rows(matched_df, (3, 1), (7, 1))
