"""Entry points that run workforce reports and models on the source tables in a data directory."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from rosterlake.history.feed import current_records
from rosterlake.sources.tables import FEED_START, REPORTING_TIME, read_table
from rosterlake.workforce import (
    attrition,
    headcount,
    identity,
    movements,
    pay,
    pay_model,
    projection,
)
from rosterlake.workforce.months import MonthRange, add_months

# The months fully covered by the change feed.
FEED_MONTHS = MonthRange(FEED_START, REPORTING_TIME.date().replace(day=1))
# The latest cutoff whose outcomes are fully observed in the feed.
LATEST_BACKTEST_CUTOFF = add_months(FEED_MONTHS.end, -attrition.HORIZON_MONTHS)


def department_plan_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each department's active headcount and mean salary with its planning targets."""
    return headcount.compare_plan_to_actual(
        _current(spark, data_dir), read_table(spark, data_dir, "department_targets")
    )


def headcount_subtotals(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Build the dashboard table of active headcount and salary by region, department and tenure, with subtotals."""
    return headcount.compute_subtotals(_current(spark, data_dir), as_of)


def headcount_month_end(
    spark: SparkSession, data_dir: str, months: MonthRange = FEED_MONTHS
) -> DataFrame:
    """Compute each department's month-end headcount and total salary, including late-arriving changes."""
    return headcount.compute_month_end_headcount(
        _read_employee_changes(spark, data_dir), months
    )


def headcount_restatements(
    spark: SparkSession, data_dir: str, months: MonthRange = FEED_MONTHS
) -> DataFrame:
    """Find month-end headcounts that were restated by late-arriving changes."""
    return headcount.find_restatements(_read_employee_changes(spark, data_dir), months)


def hire_cohort_retention(
    spark: SparkSession, data_dir: str, months: MonthRange = FEED_MONTHS
) -> DataFrame:
    """Compute the monthly retention rate of each hire-month cohort."""
    return headcount.compute_cohort_retention(
        _read_employee_changes(spark, data_dir), months
    )


def workforce_movements_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each department's monthly headcount change into joiners, leavers and transfers."""
    return movements.compute_monthly_movements(_read_employee_changes(spark, data_dir))


def department_transfer_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize transfers between departments and the associated salary changes."""
    return movements.build_transfer_matrix(_read_employee_changes(spark, data_dir))


def employment_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each employee's continuous employment periods, including rehires and the gaps between periods."""
    return movements.get_employment_periods(_read_employee_changes(spark, data_dir))


def headcount_projection(
    spark: SparkSession, data_dir: str, start: date = FEED_MONTHS.end
) -> DataFrame:
    """Project each department's headcount a year ahead from the past year's transitions, assuming no new hires."""
    return projection.project_headcount(_read_employee_changes(spark, data_dir), start)


def payroll_cost_monthly(
    spark: SparkSession, data_dir: str, months: MonthRange = FEED_MONTHS
) -> DataFrame:
    """Compute monthly cost per department by prorating annual salaries over the days each record was valid."""
    return pay.compute_monthly_payroll(_read_employee_changes(spark, data_dir), months)


def approx_salary_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each department's salary percentiles for comparison with the planning targets."""
    return pay.compute_salary_percentiles(_current(spark, data_dir))


def salary_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find salary outliers, such as monthly or 100x amounts, within each peer group."""
    return pay.find_salary_outliers(_current(spark, data_dir))


def salary_tenure_regression(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Regress log salary on tenure for each department."""
    return pay.fit_tenure_regression(_current(spark, data_dir), as_of.date())


def expected_salary_model(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Predict salaries from department, region and hire date, for imputation and anomaly detection."""
    return pay_model.predict_salaries(_current(spark, data_dir), as_of.date())


def attrition_risk_model(
    spark: SparkSession, data_dir: str, cut: date = LATEST_BACKTEST_CUTOFF
) -> DataFrame:
    """Predict six-month attrition risk and return it alongside the actual outcome.

    The model is trained on every six-month period that the feed covers before the cutoff date ``cut``.
    """
    return attrition.predict_attrition_risk(
        _read_employee_changes(spark, data_dir),
        cut,
        attrition.count_cutoffs_since(FEED_START, cut),
    )


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster employee IDs that belong to the same person, linked through shared email addresses."""
    return identity.cluster_by_email(
        [
            _read_employee_changes(spark, data_dir),
            read_table(spark, data_dir, "landed_employees"),
        ]
    )


def double_entry_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate employees entered under different IDs."""
    return identity.find_duplicate_employees(_current(spark, data_dir))


def _read_employee_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "employee_changes")


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_records(_read_employee_changes(spark, data_dir))
