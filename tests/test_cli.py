"""Test the CLI as a scheduler would invoke it."""

import json

import pytest

from rosterlake.cli import main
from tests.deployment import record


def test_stream_resumes_when_warehouse_dir_is_set(warehouse, data_root):
    for _ in range(2):
        main(
            [
                "query",
                "stream_fact_upsert",
                str(data_root / "sf0.001"),
                "--warehouse-dir",
                warehouse.folder.path,
            ]
        )
    assert warehouse.table("live", "fct_employees_active").version().number == 1


def test_missing_setting_exits_with_usage_error(capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["refresh", "--warehouse-dir", "/lake"])
    assert "needs deliveries_dir" in capsys.readouterr().err
