"""Tests for the ML models: out-of-sample accuracy and data leakage."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal
from statistics import mean, median

import pytest
from pyspark.sql import functions as F

from rosterlake.sources.tables import SCHEMAS
from rosterlake.workforce import queries
from rosterlake.workforce.attrition import predict_attrition_risk
from rosterlake.workforce.pay_model import predict_salaries, with_pay_features
from tests.compare import assert_matches_sql
from tests.odd_data import EdgeCaseDataGenerator

EMPLOYEE_SCHEMA = """
    employee_id string, department string, source_region string, hire_date date, is_active boolean,
    salary decimal(28,6)"""
CUTOFF_DATE = date(2025, 7, 1)


@pytest.fixture
def predict(frame):
    """Return a function that maps (id, department, hire date, salary) tuples to predicted salaries by id."""

    def predict_by_id(*employees: tuple) -> dict[str, float | None]:
        rows = [
            (emp_id, dept, "north", hired, True, pay and Decimal(pay))
            for emp_id, dept, hired, pay in employees
        ]
        return dict(
            predict_salaries(frame(EMPLOYEE_SCHEMA, *rows), CUTOFF_DATE)
            .select("employee_id", "expected_salary")
            .collect()
        )

    return predict_by_id


def test_salary_model_outperforms_department_median_baseline(spark, data_root):
    rows = queries.expected_salary_model(spark, str(data_root / "sf0.01")).collect()
    assert all(row.expected_salary > 0 for row in rows)
    labeled = [
        (row.department, float(row.salary), row.expected_salary)
        for row in rows
        if (row.salary or 0) > 0
    ]
    salaries = defaultdict(list)
    for department, salary, _ in labeled:
        salaries[department].append(salary)
    model_error = median(
        abs(predicted - salary) / salary for _, salary, predicted in labeled
    )
    baseline_error = median(
        abs(median(salaries[department]) - salary) / salary
        for department, salary, _ in labeled
    )
    assert len(labeled) >= 1000 and model_error <= 0.85 * baseline_error


def test_own_salary_does_not_leak_into_prediction(predict):
    rng = random.Random(5)
    others = [
        (f"E{n}", rng.choice("ab"), date(2000 + n % 20, 1, 1), rng.randrange(400, 600))
        for n in range(40)
    ]
    others += [("negative", "a", None, -1), ("alone", "c", date(1, 1, 1), None)]
    baseline, with_outlier = (
        predict(("me", "a", date(2010, 1, 1), salary), *others)
        for salary in (500, 10**20)
    )
    assert baseline["me"] == with_outlier["me"]
    assert all(
        300 < predicted < 700
        for predicted in [*baseline.values(), *with_outlier.values()]
    )


def test_prediction_is_null_only_without_training_data(predict):
    predictions = predict(
        ("paid", "a", None, 500), *((f"unpaid {n}", "b", None, None) for n in range(20))
    )
    assert predictions.pop("paid") is None
    assert list(predictions.values()) == pytest.approx([500] * 20)


def test_attrition_model_meets_auc_and_calibration_thresholds(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    risks_df = queries.attrition_risk_model(spark, data_dir)
    state_sql = """(FROM employee_changes WHERE updated_at < '{}'
                QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY updated_at DESC, change_id DESC) = 1)"""
    outcomes_sql = f"""
        SELECT employee_id, earlier.department, later.is_active IS FALSE AS has_left
        FROM {state_sql.format(CUTOFF_DATE)} earlier JOIN {state_sql.format("2026-01-01")} later USING (employee_id)
        WHERE earlier.is_active"""
    assert_matches_sql(risks_df.drop("risk"), outcomes_sql, data_dir)

    rows = risks_df.collect()
    positives, negatives = (
        sorted(row.risk for row in rows if row.has_left == label)
        for label in (True, False)
    )
    auc = mean(
        (bisect_left(negatives, risk) + bisect_right(negatives, risk)) / 2
        for risk in positives
    ) / len(negatives)
    assert len(positives) >= 300 and auc > 0.62
    assert 0.7 < sum(positives + negatives) / len(positives) < 1.3


def test_attrition_risk_ignores_duplicates_and_post_cutoff_changes(frame):
    changes_df = frame(
        SCHEMAS["employee_changes"],
        *EdgeCaseDataGenerator(4).tables()["employee_changes"],
    )
    pre_cutoff_df = changes_df.filter(F.col("updated_at") < CUTOFF_DATE).distinct()
    full_feed_risks, pre_cutoff_risks = (
        dict(
            predict_attrition_risk(df, CUTOFF_DATE)
            .select("employee_id", "risk")
            .collect()
        )
        for df in (changes_df, pre_cutoff_df)
    )
    assert full_feed_risks and full_feed_risks == pre_cutoff_risks


def test_attrition_risk_is_defined_without_any_history(frame):
    new_hire = (
        1,
        "E1",
        None,
        None,
        datetime(2025, 6, 30),
        True,
        "it",
        None,
        "north",
        datetime(2025, 6, 30),
    )
    [row] = predict_attrition_risk(
        frame(SCHEMAS["employee_changes"], new_hire), CUTOFF_DATE
    ).collect()
    assert 0 < row.risk < 1 and not row.has_left


def test_long_tenure_is_not_capped_and_only_placeholder_dates_are_imputed(frame):
    hires_df = frame(
        "hire_date date, salary int",
        (date(1980, 7, 1), 1),
        (date(1970, 1, 1), 1),
        (date(2030, 1, 1), 1),
    )
    assert [
        round(row.tenure)
        for row in with_pay_features(hires_df, F.lit(CUTOFF_DATE)).collect()
    ] == [45, 5, 0]


def test_fits_one_coefficient_per_department_over_requested_training_window(frame):
    def make_change(
        employee_id: str, team: int, updated_at: datetime, is_active: bool
    ) -> tuple:
        return (
            0,
            employee_id,
            None,
            None,
            updated_at,
            is_active,
            f"team {team}",
            None,
            "north",
            updated_at,
        )

    hired_at = datetime(2020, 1, 1)
    left_at = datetime(2022, 2, 1)
    teams = range(2500)
    changes = [
        make_change(f"{group} {team}", team, hired_at, True)
        for team in teams
        for group in ("stays", "may leave")
    ]
    changes += [
        make_change(f"may leave {team}", team, left_at, False) for team in teams[::2]
    ]
    risks_df = predict_attrition_risk(
        frame(SCHEMAS["employee_changes"], *changes), CUTOFF_DATE, training_cuts=7
    )
    risk_by_team = dict(risks_df.select("department", "risk").collect())
    [with_exits], [without_exits] = (
        {risk_by_team[f"team {team}"] for team in teams[offset::2]} for offset in (0, 1)
    )
    assert with_exits > without_exits
