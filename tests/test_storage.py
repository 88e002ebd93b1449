"""Tests for atomic table writes and scratch storage."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rosterlake.errors import MissingTableError
from rosterlake.storage.folder import Folder
from rosterlake.storage.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    get_shared_folder,
    temporary_scratch,
    write_scratch,
)
from tests.compare import assert_rows


@pytest.fixture
def table(warehouse):
    return warehouse.table("storage_tests", "numbers")


def test_table_in_missing_schema_does_not_exist(table):
    assert not table.exists()
    with pytest.raises(MissingTableError, match="storage_tests.numbers"):
        table.read()


@pytest.mark.parametrize(
    ("schema", "name"), [("a/../b", "t"), ("s", "t; DROP TABLE u")]
)
def test_rejects_unsafe_table_names(warehouse, schema, name):
    with pytest.raises(ValueError, match="Unsafe name"):
        warehouse.table(schema, name)


def test_replace_from_same_table_preserves_reader_snapshot(table, frame):
    assert table.replace(frame("n int", (1,), (2,))) == 2
    snapshot_df = table.read()
    assert table.replace(snapshot_df.filter("n = 2")) == 1
    assert_rows(table.read(), (2,))
    assert_rows(snapshot_df, (1,), (2,))


def test_append_matches_columns_by_name_and_is_idempotent_per_load_id(table, frame):
    assert table.append(frame("a int, b int", (1, 2)), load_id="monday") == 1
    assert table.append(frame("b int, a int", (4, 3))) == 1
    assert table.append(frame("a int, b int", (5, 6)), load_id="monday") == 0
    with pytest.raises(ValueError, match="has the columns"):
        table.append(frame("a int, b string", (7, "8")))
    assert_rows(table.read(), (1, 2), (3, 4))
    assert table.row_count() == 2
    table.compact()
    assert table.append(frame("a int, b int", (5, 6)), load_id="monday") == 0
    assert len(table.read().inputFiles()) == 1 and table.row_count() == 2


def test_draft_publishes_atomically_and_abandoned_draft_is_not_visible(
    warehouse, frame
):
    def write_draft(draft_id: str, value: int):
        draft_warehouse = warehouse.drafting(draft_id)
        for name in "ab":
            draft_warehouse.table("s", name).append(frame("n int", (value,)))
        return draft_warehouse

    write_draft("abandoned", 1)
    finished_draft = write_draft("finished", 2)
    assert warehouse.tables() == []
    finished_draft.publish_draft()
    assert [table.read().collect() for table in warehouse.tables()] == [[(2,)], [(2,)]]


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(spark.range(2))
    failing_df = spark.range(100).select(
        F.when(F.col("id") < 99, F.col("id")).otherwise(F.raise_error("late fault"))
    )
    with pytest.raises(Exception, match="late fault"):
        table.replace(failing_df.toDF("id"))
    assert_rows(table.read(), (0,), (1,))


def test_second_write_of_same_version_fails(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.write_note("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.write_note("1.json", "second")
    assert folder.read_note("1.json") == "first"


def test_partitions_are_replaced_and_dropped_independently(table, frame):
    initial_folders = table.replace_parts(
        frame("n int, day string", (1, "mon"), (2, "tue"), (3, "wed")), ["day"]
    )
    table.replace_parts(frame("n int, day string", (20, "tue")), ["day"])
    table.drop_parts(["day=wed"])
    assert_rows(table.read(), (1,), (20,))
    assert table.retired_folders() == [
        initial_folders["day=tue"],
        initial_folders["day=wed"],
    ]
    with pytest.raises(MissingTableError, match="day=wed"):
        table.read(["day=mon", "day=wed"])


def test_catalog_view_refreshes_only_on_expose(spark, table, frame):
    table.append(frame("n int", (1,)))
    table.expose()
    table.append(frame("n int", (2,)))
    assert_rows(spark.table("storage_tests.numbers"), (1,))
    table.expose()
    assert_rows(spark.table("storage_tests.numbers"), (1,), (2,))


def test_pre_gregorian_dates_round_trip_unchanged(table, frame):
    mistyped_dates = [(date(202, 5, 17),), (date(1582, 10, 10),)]
    table.replace(frame("hire_date date", *mistyped_dates))
    assert_rows(table.read(), *mistyped_dates)
    assert_rows(write_scratch(table.read()).rows, *mistyped_dates)


def test_scratch_data_is_written_to_configured_shared_folder(spark, frame):
    shared_folder = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    existing_checkpoints = set(shared_folder.glob("*/rdd-*"))
    materialized_df = materialize(frame("n int", (1,)))
    assert set(shared_folder.glob("*/rdd-*")) - existing_checkpoints
    write_result = write_scratch(materialized_df)
    assert write_result.row_count == 1
    assert all(str(shared_folder) in path for path in write_result.rows.inputFiles())


def test_temporary_scratch_deletes_only_its_own_folder(spark, frame):
    shared_folder = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    source_df = write_scratch(frame("n int", (1,))).rows
    existing_paths = set(shared_folder.iterdir())
    with pytest.raises(InterruptedError), temporary_scratch(source_df) as temp_df:
        assert_rows(temp_df, (1,))
        assert len(set(shared_folder.iterdir()) - existing_paths) == 1
        raise InterruptedError
    assert set(shared_folder.iterdir()) == existing_paths
    assert_rows(source_df, (1,))


def test_shared_folder_is_required_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(spark)
