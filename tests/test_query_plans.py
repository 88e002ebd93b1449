"""Tests for physical query plans: predicate pushdown, column pruning and shuffle counts."""

import re
from pathlib import Path

import pytest

from rosterlake.registry import discover_queries
from tests.scale import get_physical_plan


@pytest.fixture
def plan(spark, data_root):
    """Return a function that gets a named query's physical plan, optionally for a subset of its columns."""
    return lambda name, columns="*": get_physical_plan(
        discover_queries()[name](spark, str(data_root / "sf0.001")).select(columns)
    )


def test_as_of_predicate_is_pushed_down_to_scan(plan):
    assert "LessThanOrEqual(valid_from,2023-07-01T00:00)" in plan("history_as_of")


def test_staging_prunes_unselected_columns(plan):
    read_schemas = " ".join(
        re.findall(r"ReadSchema: (.*)", plan("stage_employees", "department"))
    )
    assert (
        "department" in read_schemas
        and "email" not in read_schemas
        and "salary" not in read_schemas
    )


@pytest.mark.parametrize(
    "name",
    [
        "enrich_salary_vs_target",
        "point_in_time_lookups",
        "history_field_changes",
        "employment_spells",
    ],
)
def test_per_employee_queries_shuffle_once_and_stay_in_jvm(plan, name):
    physical_plan = plan(name)
    assert physical_plan.count("Arguments: hashpartitioning") == 1
    assert not re.search("Python|CartesianProduct|NestedLoopJoin", physical_plan)


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [
        name for name in discover_queries() if f"| `{name}` |" not in query_docs
    ] == []
