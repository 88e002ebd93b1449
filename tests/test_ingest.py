"""Test daily ingestion using CSV files on disk. The malformed lines are synthetic."""

import csv
import os
import random
from datetime import datetime

import pytest

from rosterlake.errors import IngestionError
from rosterlake.ingest.consolidation import consolidate
from rosterlake.plans.maintenance import retired_folders
from tests.compare import assert_rows
from tests.deployment import record


def test_unparseable_timestamp_fails_consolidation_only_in_strict_mode(frame):
    landed_df = frame(
        "employee_id string, record_id int, updated_at string",
        ("E1", 1, "yesterday"),
        ("E2", 2, None),
    )
    assert_rows(consolidate(landed_df, ["employee_id"]), ("E2", 2, None))
    with pytest.raises(IngestionError, match="1 record"):
        consolidate(landed_df, ["employee_id"], strict=True)


def test_consolidation_is_idempotent(frame):
    landed_df = frame(
        "employee_id string, record_id int, updated_at string",
        *[("E1", 1, "2026-3-1 8:00:00")] * 2
    )
    assert_rows(
        consolidate(consolidate(landed_df, ["employee_id"]), ["employee_id"]),
        ("E1", 1, datetime(2026, 3, 1, 8)),
    )
