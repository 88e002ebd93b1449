"""Test incremental loads with a strict high-water mark and merges with deletes."""

from datetime import date, datetime

import pytest
from rosterlake.operators.joins import MAX_BROADCAST_BYTES_SETTING, Lookup
from tests.scale import configured

SCHEMA = "employee_id string, updated_at timestamp_ntz, note string"
MON, TUE, WED = (datetime(2026, 3, day) for day in (2, 3, 4))


@pytest.fixture
def fact(warehouse):
    return warehouse.table("marts", "fact")


def test_batch_broadcast_size_counts_only_key_columns(spark, frame):
    batch_df = frame(SCHEMA, ("a", MON, "long note " * 1000))
    with configured(spark, {MAX_BROADCAST_BYTES_SETTING: 100}):
        assert (
            Lookup.measure(batch_df, sized_by=["employee_id"]).is_small
            and not Lookup.measure(batch_df).is_small
        )
