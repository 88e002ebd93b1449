"""Predict expected salary from department, region and tenure.

The model is ``ln(salary) = department effect + region effect + slope * tenure``. It needs only sufficient statistics
per department, region and coarse salary band, so employee records are scanned once and the fit runs on a table that
doesn't grow with headcount.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.functions.times import null_if_placeholder_date
from rosterlake.operators.joins import lookup_join
from rosterlake.storage.scratch import materialize
from rosterlake.workforce.pay import DAYS_PER_YEAR

SEGMENT_COLUMNS = ("department", "source_region")
SUFFICIENT_STAT_COLUMNS = (
    "people",
    "sum_pay",
    "sum_tenure",
    "sum_tenure_squared",
    "sum_tenure_pay",
)
NUM_FOLDS = 5
NUM_ITERATIONS = 3

DEFAULT_TENURE_YEARS = 5
# Band width is in units of log salary. Bands far from the median band, where misscaled salaries (monthly or 100x
# amounts) fall, are heavily downweighted.
BAND_WIDTH = 0.5
PLAUSIBLE_BANDS = 3
IMPLAUSIBLE_WEIGHT = 0.001
# Regularization terms that shrink the effects and the slope towards zero for small samples.
LEVEL_PRIOR = 0.3
SLOPE_PRIOR = 25


def with_pay_features(df: DataFrame, as_of: Column) -> DataFrame:
    """Add ``tenure`` in years (defaulted for missing or placeholder hire dates) and ``log_salary`` (if salary > 0)."""
    years = F.datediff(as_of, null_if_placeholder_date("hire_date")) / DAYS_PER_YEAR
    tenure = F.when(years.isNull(), DEFAULT_TENURE_YEARS).otherwise(
        F.greatest(years, F.lit(0))
    )
    return df.withColumns(
        {"tenure": tenure, "log_salary": F.when(F.col("salary") > 0, F.ln("salary"))}
    )


def aggregate_pay_stats(df: DataFrame, model_key: str) -> DataFrame:
    """Compute ``SUFFICIENT_STAT_COLUMNS`` over records with a salary, by ``model_key``, segment and salary band."""
    log_salary = F.col("log_salary")
    tenure = F.col("tenure")
    terms = zip(
        SUFFICIENT_STAT_COLUMNS,
        [F.lit(1), log_salary, tenure, tenure * tenure, tenure * log_salary],
        strict=True,
    )
    aggregates = (
        F.sum(_to_decimal_or_zero(F.when(log_salary.isNotNull(), term)))
        .cast("double")
        .alias(name)
        for name, term in terms
    )
    return df.groupBy(
        model_key, *SEGMENT_COLUMNS, F.floor(log_salary / BAND_WIDTH).alias("band")
    ).agg(*aggregates)


def fit_pay_model(stats: DataFrame, model_key: str) -> DataFrame:
    """Fit one log salary model per ``model_key`` value, returning each segment's intercept (``level``) and ``slope``.

    The slope is estimated from within-segment variation. Department and region effects are then estimated by
    backfitting, each on the other's residuals. Coefficients are null for a model with no data.
    """
    count, sum_pay, sum_tenure, sum_tenure_squared, sum_tenure_pay = map(
        F.col, SUFFICIENT_STAT_COLUMNS
    )

    def window_sum(value: Column, *partition_columns: str) -> Column:
        return F.sum(value).over(Window.partitionBy(model_key, *partition_columns))

    median_band = F.percentile("band", 0.5, count.cast("bigint")).over(
        Window.partitionBy(model_key)
    )
    weight = F.when(
        F.abs(F.col("band") - median_band) <= PLAUSIBLE_BANDS, 1.0
    ).otherwise(IMPLAUSIBLE_WEIGHT)
    covariation = window_sum(sum_tenure_pay - F.try_divide(sum_tenure * sum_pay, count))
    variation = window_sum(
        sum_tenure_squared - F.try_divide(sum_tenure * sum_tenure, count)
    )
    segments = (
        stats.withColumn("weight", weight)
        .groupBy(model_key, *SEGMENT_COLUMNS)
        .agg(
            *(
                F.sum(F.col("weight") * F.col(name)).alias(name)
                for name in SUFFICIENT_STAT_COLUMNS
            )
        )
        .withColumn("slope", covariation / (variation + SLOPE_PRIOR))
        .withColumn("starting_pay", sum_pay - F.col("slope") * sum_tenure)
        .withColumn(
            "base", F.try_divide(window_sum(F.col("starting_pay")), window_sum(count))
        )
        .withColumn("region_level", F.lit(0.0))
    )

    def estimate_effect(group_column: str, other_effect_column: str) -> Column:
        residual = F.col("starting_pay") - count * (
            F.col("base") + F.col(other_effect_column)
        )
        return window_sum(residual, group_column) / (
            window_sum(count, group_column) + LEVEL_PRIOR
        )

    department_effect = estimate_effect("department", "region_level")
    region_effect = estimate_effect("source_region", "department_level")
    for _ in range(NUM_ITERATIONS):
        segments = segments.withColumn(
            "department_level", department_effect
        ).withColumn("region_level", region_effect)
    intercept = F.col("base") + F.col("department_level") + F.col("region_level")
    return segments.select(
        model_key, *SEGMENT_COLUMNS, "slope", intercept.alias("level")
    )


def predict_log_salary() -> Column:
    """Predict log salary for a record joined to its segment's coefficients from :func:`fit_pay_model`."""
    return F.col("level") + F.col("slope") * F.col("tenure")


def predict_salaries(current_df: DataFrame, as_of: date) -> DataFrame:
    """Return the actual and expected salary of each active employee.

    Predictions are out-of-fold: employees are split into folds by ID and each fold is scored by a model trained on
    the others, so an employee's own salary never leaks into their prediction.
    """
    fold = F.pmod(F.hash("employee_id"), F.lit(NUM_FOLDS)).alias("fold")
    active_df = with_pay_features(current_df.filter("is_active"), F.lit(as_of))
    active_df = materialize(
        active_df.select(
            "employee_id", *SEGMENT_COLUMNS, "salary", "tenure", "log_salary", fold
        )
    )
    # Zero out the held-out fold's statistics instead of dropping them, so its segments still get intercepts.
    is_held_out = F.col("fold") == F.col("held_out")
    training_stats = (
        aggregate_pay_stats(active_df, "fold")
        .withColumn("held_out", F.explode(F.lit(list(range(NUM_FOLDS)))))
        .withColumns(
            {
                name: F.when(is_held_out, 0.0).otherwise(F.col(name))
                for name in SUFFICIENT_STAT_COLUMNS
            }
        )
    )
    models = fit_pay_model(training_stats, "held_out").withColumnRenamed(
        "held_out", "fold"
    )
    prediction = F.coalesce(predict_log_salary(), _leave_one_out_mean(active_df))
    return lookup_join(active_df, models, ["fold", *SEGMENT_COLUMNS], "left").select(
        "employee_id",
        "department",
        "salary",
        F.exp(F.round(prediction, 7)).alias("expected_salary"),
    )


def _leave_one_out_mean(active_df: DataFrame) -> Column:
    """Return the mean log salary of all other employees, as a fallback when one fold holds all known salaries."""
    log_salary = F.col("log_salary")
    totals = active_df.select(
        F.struct(
            F.sum(_to_decimal_or_zero(log_salary)).alias("pay"),
            F.count(log_salary).alias("people"),
        )
    ).scalar()
    return F.try_divide(
        totals["pay"] - _to_decimal_or_zero(log_salary),
        totals["people"] - log_salary.isNotNull().cast("int"),
    )


def _to_decimal_or_zero(value: Column) -> Column:
    """Cast to decimal, replacing null with zero. Unlike sums of doubles, decimal sums don't depend on row order."""
    return F.zeroifnull(value).cast("decimal(18,9)")
