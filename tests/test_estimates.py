"""Test approximate reports against exact results on sample and edge-case data."""

from bisect import bisect_left, bisect_right

import pytest

from rosterlake.definitions import load_sql_definition
from rosterlake.quality import queries as quality
from rosterlake.workforce import queries as workforce
from tests.compare import assert_matches_sql, connect
from tests.odd_data import EdgeCaseDataGenerator, write_tables


@pytest.fixture(scope="module", params=["sample", "odd"])
def data_dir(request, spark, data_root, tmp_path_factory) -> str:
    if request.param == "sample":
        return str(data_root / "sf0.1")
    return write_tables(
        tmp_path_factory.mktemp("odd"), EdgeCaseDataGenerator(3).tables()
    )


def assert_estimates(result_df, exact_sql: str, data_dir: str) -> None:
    """Assert that the last column is within 5% or 2 of the exact value and all other columns match exactly."""
    exact = {
        tuple(key): count for *key, count in connect(data_dir).sql(exact_sql).fetchall()
    }
    estimated = {tuple(key): count for *key, count in result_df.collect()}
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_key_cardinality(spark, data_dir):
    exact_sql = """
        SELECT run_date, name, count(value), count(DISTINCT value)
        FROM landed_employees UNPIVOT INCLUDE NULLS (value FOR name IN (employee_id, email))
        GROUP BY name, ROLLUP (run_date)"""
    assert_estimates(
        quality.approx_key_cardinality(spark, data_dir), exact_sql, data_dir
    )


def test_rolling_changed_employees(spark, data_dir):
    exact_sql = """
        WITH days AS (SELECT source_region, received_at::DATE AS day, count(*) AS n FROM employee_changes GROUP BY ALL)
        SELECT days.*, count(DISTINCT employee_id)
        FROM days JOIN employee_changes USING (source_region)
        WHERE received_at::DATE BETWEEN day - 29 AND day
        GROUP BY ALL"""
    assert_estimates(
        quality.approx_rolling_changed_employees(spark, data_dir), exact_sql, data_dir
    )


def test_hot_keys(spark, data_dir):
    exact_sql = """
        SELECT column_name, key_value, count(*) AS approx_rows
        FROM landed_employees UNPIVOT (key_value FOR column_name IN (employee_id, email, department))
        GROUP BY ALL
        HAVING 100 * count(*) >= (SELECT count(*) FROM landed_employees)"""
    assert assert_matches_sql(
        quality.approx_hot_keys(spark, data_dir), exact_sql, data_dir
    )


def test_salary_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    active_employees_sql = f"FROM ({load_sql_definition('current_records')}) WHERE is_active AND salary >= 0"
    by_department = connect(data_dir).sql(
        f"SELECT department, list(salary ORDER BY salary) {active_employees_sql} GROUP BY ALL"
    )
    salaries_by_department = dict(by_department.fetchall())
    percentile_rows = workforce.approx_salary_percentiles(spark, data_dir).collect()
    assert len(percentile_rows) == 5 * len(salaries_by_department)
    for department, percentile, employee_count, salary in percentile_rows:
        salaries = salaries_by_department[department]
        min_rank = bisect_left(salaries, salary) + 1
        max_rank = bisect_right(salaries, salary)
        tolerance = employee_count / 100 + 1
        assert employee_count == len(salaries) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= employee_count * percentile / 100
            <= max_rank + tolerance
        )


def test_most_checks_inferred_from_earlier_runs_pass_on_latest_run(spark, data_dir):
    suggestions = quality.suggest_quality_checks(spark, data_dir).collect()
    configured_checks = (
        connect(data_dir)
        .sql("SELECT target_table, target_column, rule_kind FROM quality_checks")
        .fetchall()
    )
    assert {"employee_id_not_null", "employee_id_unique"} <= {
        row.check_name for row in suggestions
    }
    for row in suggestions:
        assert row.in_suite == (
            (row.target_table, row.target_column, row.rule_kind) in configured_checks
        )
    assert min(row.failing_on_latest_run for row in suggestions) == 0
    assert sum(row.holds_on_latest_run for row in suggestions) >= 0.75 * len(
        suggestions
    )


def test_suggested_checks_run_unmodified_in_configured_suite(
    spark, warehouse, tmp_path
):
    tables = EdgeCaseDataGenerator(3).tables()
    suggestions = quality.suggest_quality_checks(
        spark, write_tables(tmp_path / "before", tables), warehouse
    ).collect()
    data_dir = write_tables(
        tmp_path / "after",
        tables | {"quality_checks": [row[:8] for row in suggestions]},
    )
    results_df = quality.configured_checks_run(
        spark, data_dir, warehouse=warehouse
    ).select("check_id", "failing_rows")
    assert dict(results_df.collect()) == {
        row.check_id: row.failing_on_latest_run for row in suggestions
    }
    assert all(
        row.in_suite
        for row in quality.suggest_quality_checks(spark, data_dir).collect()
    )
