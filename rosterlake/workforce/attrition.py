"""Predict each employee's risk of leaving within six months.

Employees are snapshotted at cutoffs six months apart. A logistic regression is trained on the earlier cutoffs to
predict attrition by the next cutoff from tenure, department and the gap to expected pay, then scores the last cutoff.
"""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.functions.times import month_diff
from rosterlake.history.feed import CHANGE_ORDER, filter_timestamped_changes
from rosterlake.operators.joins import Lookup, lookup_join
from rosterlake.operators.periods import build_period_spans
from rosterlake.session import create_local_df
from rosterlake.storage.scratch import materialize
from rosterlake.workforce.pay_model import (
    SEGMENT_COLUMNS,
    predict_log_salary,
    fit_pay_model,
    aggregate_pay_stats,
    with_pay_features,
)

HORIZON_MONTHS = 6
TRAINING_CUTOFFS = 3

NUMERIC_FEATURES = ("pay_gap", "log_tenure", "is_newcomer")
# Strength of the prior that shrinks department effects towards zero, measured in employees.
DEPARTMENT_PRIOR = 8.0
NEWCOMER_YEARS = 2


def predict_attrition_risk(
    changes: DataFrame, cutoff: date, training_cuts: int = TRAINING_CUTOFFS
) -> DataFrame:
    """Return the predicted ``risk`` and actual six-month outcome for each employee active at ``cutoff``.

    ``cutoff`` must be the first day of a month, and only earlier changes affect the risk. The model is trained on
    employees active at any of the preceding ``training_cuts`` cutoffs. These should not predate the start of the
    feed, which contains no earlier departures.
    """
    features_df = _with_features(
        materialize(_get_staff_at_cutoffs(changes, cutoff, training_cuts))
    )
    scored_df = _with_log_odds(
        features_df.filter("cut_no = 0"), training=features_df.filter("cut_no < 0")
    )
    risk = F.round(1 / (1 + F.exp(-F.col("log_odds"))), 6)
    return scored_df.select("employee_id", "department", "has_left", risk.alias("risk"))


def count_cutoffs_since(start: date, cutoff: date) -> int:
    """Count the cutoffs before ``cutoff`` that are covered by a feed beginning on ``start``."""
    return max(
        0,
        (12 * (cutoff.year - start.year) + cutoff.month - start.month)
        // HORIZON_MONTHS,
    )


def _get_staff_at_cutoffs(
    changes: DataFrame, cutoff: date, training_cuts: int
) -> DataFrame:
    """Return active employees per cutoff, labelled ``has_left`` as of the next one. Cutoffs count back from zero."""
    next_cutoff_index = (
        F.floor(month_diff(F.lit(cutoff), "updated_at") / HORIZON_MONTHS).cast("int")
        + 1
    )
    columns = [*SEGMENT_COLUMNS, "is_active", "hire_date", "salary"]
    spans = build_period_spans(
        filter_timestamped_changes(changes),
        ["employee_id"],
        CHANGE_ORDER,
        columns,
        next_cutoff_index,
        (-training_cuts, 2),
    )
    next_is_active = F.lead("is_active").over(
        Window.partitionBy("employee_id").orderBy("span_start")
    )
    cutoff_index = F.col("cut_no")
    last_cutoff_index = F.col("span_end") - 1
    snapshots = (
        spans.withColumn("ends_in_exit", next_is_active.eqNullSafe(False))
        .withColumn("cut_no", F.explode(F.sequence("span_start", last_cutoff_index)))
        .filter("is_active AND cut_no <= 0")
        .withColumn(
            "has_left", F.col("ends_in_exit") & (cutoff_index == last_cutoff_index)
        )
    )
    snapshots = with_pay_features(
        snapshots, F.add_months(F.lit(cutoff), cutoff_index * HORIZON_MONTHS)
    )
    return snapshots.select(
        "employee_id", "cut_no", *SEGMENT_COLUMNS, "tenure", "log_salary", "has_left"
    )


def _with_features(snapshots: DataFrame) -> DataFrame:
    """Add features for tenure, bucketed by half year, and the gap to expected pay, bucketed in steps of 2.5%.

    Numeric features are scaled up so that the regularization, which targets the departments, barely shrinks them.
    """
    tenure_years = F.floor(F.col("tenure") * 2) / 2
    gap = F.col("log_salary") - predict_log_salary()
    # Missing or misscaled salaries (monthly or 100x amounts) carry no signal, so their gap is zero.
    clipped_gap = F.when(
        F.abs(gap) < 1, F.least(F.greatest(gap, F.lit(-0.5)), F.lit(0.5))
    ).otherwise(0.0)
    features = {
        "pay_gap": F.round(clipped_gap / 0.025) / 2,
        "log_tenure": 2 * F.log1p(tenure_years),
        "is_newcomer": F.when(tenure_years < NEWCOMER_YEARS, 2.0).otherwise(0.0),
    }
    pay_models = fit_pay_model(aggregate_pay_stats(snapshots, "cut_no"), "cut_no")
    return lookup_join(
        snapshots, pay_models, ["cut_no", *SEGMENT_COLUMNS], "left"
    ).withColumns(features)


def _with_log_odds(scoring_df: DataFrame, training: DataFrame) -> DataFrame:
    """Fit the regression and add the predicted ``log_odds``. Departments unseen in training are treated as average."""
    weighted_df = _aggregate_to_weighted_rows(training)
    # The unpartitioned window is safe: like the model's coefficients, it holds one entry per department.
    department_index = F.row_number().over(Window.orderBy("department")) - 1
    department_lookup = Lookup.measure(
        weighted_df.select("department").distinct().withColumn("slot", department_index)
    )
    samples = _with_prior(
        department_lookup.join(weighted_df, ["department"], "inner").drop("department"),
        department_lookup.row_count,
    )
    [total_weight] = samples.select(F.sum("weight")).first()
    stages = [
        OneHotEncoder(inputCol="slot", outputCol="departments"),
        VectorAssembler(
            inputCols=[*NUMERIC_FEATURES, "departments"], outputCol="features"
        ),
        LogisticRegression(
            weightCol="weight",
            standardization=False,
            regParam=DEPARTMENT_PRIOR / total_weight,
        ),
    ]
    model = Pipeline(stages=stages).fit(samples).stages[-1]
    coefficients = model.coefficients.toArray().tolist()
    department_effects = create_local_df(
        scoring_df.sparkSession,
        enumerate(coefficients[len(NUMERIC_FEATURES) :]),
        "slot int, lean double",
    )
    scoring_df = lookup_join(
        scoring_df,
        department_lookup.rows.join(department_effects, "slot"),
        ["department"],
        "left",
    )
    terms = (
        F.col(name) * coefficients[index] for index, name in enumerate(NUMERIC_FEATURES)
    )
    return scoring_df.withColumn(
        "log_odds", sum(terms, F.zeroifnull("lean") + model.intercept)
    )


def _aggregate_to_weighted_rows(training: DataFrame) -> DataFrame:
    """Collapse identical features and labels into weighted rows, so iteration cost doesn't grow with headcount."""
    label = F.col("has_left").cast("double").alias("label")
    weight = F.count("*").cast("double").alias("weight")
    return materialize(
        training.groupBy("department", *NUMERIC_FEATURES, label).agg(weight)
    )


def _with_prior(samples: DataFrame, unused_index: int) -> DataFrame:
    """Add a half-weight pseudo-observation per class in an unused category, so the fit is defined for any input."""
    samples = samples.select("slot", *NUMERIC_FEATURES, "label", "weight")
    prior_rows = [
        (unused_index, *(0.0 for _ in NUMERIC_FEATURES), label, 0.5)
        for label in (0.0, 1.0)
    ]
    samples = samples.unionByName(
        create_local_df(samples.sparkSession, prior_rows, samples.schema.toDDL())
    )
    return materialize(
        samples.hint("rebalance", "slot").sortWithinPartitions(*samples.columns)
    )
