"""Change feed processing for full employee records, including late arrivals, duplicates and corrections.

Changes with a null ``updated_at`` can't be ordered and are ignored. The rest are deduplicated by employee and
``updated_at``, keeping the highest ``change_id`` as the correction. The resulting rows are the employee's versions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.columns import stack_rows
from rosterlake.operators.as_of import as_of_join
from rosterlake.operators.latest import get_latest_per_key
from rosterlake.operators.sequences import WindowStep, with_window_measures, lag_value
from rosterlake.operators.snapshot import HistorySpec, build_history_from_log

CHANGE_ORDER = ("updated_at", "change_id")
AUDITED_FIELDS = ("email", "hire_date", "department", "salary", "is_active")

EMPLOYEE_HISTORY = HistorySpec(
    ("employee_id",), "updated_at", ("email", "department", "salary", "is_active")
)
FEED_HISTORY = HistorySpec(
    ("employee_id",), "updated_at", ("change_id", *EMPLOYEE_HISTORY.tracked)
)


def filter_timestamped_changes(changes_df: DataFrame) -> DataFrame:
    """Return the changes with a non-null ``updated_at``."""
    return changes_df.filter("updated_at IS NOT NULL")


def current_records(changes_df: DataFrame) -> DataFrame:
    """Return the latest version for each employee."""
    return get_latest_per_key(
        filter_timestamped_changes(changes_df), ["employee_id"], CHANGE_ORDER
    )


def build_versions(
    changes_df: DataFrame, columns: Sequence[str], *steps: WindowStep
) -> DataFrame:
    """Return each employee's versions with ``columns`` and the time-ordered window measures defined by ``steps``."""
    timestamped_df = filter_timestamped_changes(changes_df).select(
        "employee_id", *CHANGE_ORDER, *columns
    )
    return with_window_measures(
        timestamped_df, ["employee_id"], ["updated_at"], *steps, tiebreaks=["change_id"]
    )


def build_scd2_history(changes_df: DataFrame) -> DataFrame:
    """Build SCD Type 2 history with one row per version, valid until the employee's next version."""
    history_df = build_history_from_log(
        changes_df.select(*FEED_HISTORY.columns), FEED_HISTORY, ["change_id"]
    )
    return history_df.withColumn("is_current", F.isnull("valid_to"))


def get_field_changes(
    changes_df: DataFrame, fields: Sequence[str] = AUDITED_FIELDS
) -> DataFrame:
    """Return one row per field changed between consecutive versions, with the old and new values as strings."""
    change_exprs = []
    for field in fields:
        old, new = F.col("old")[field], F.col(field)
        # Few fields change per version, so only cast the changed ones to string.
        change_exprs.append(
            [
                F.when(~old.eqNullSafe(new), expr.cast("string"))
                for expr in (F.lit(field), old, new)
            ]
        )
    return (
        build_versions(changes_df, fields, {"old": lag_value(F.struct(*fields))})
        .filter("old IS NOT NULL")
        .withColumnRenamed("updated_at", "changed_at")
        .select(
            "employee_id",
            "changed_at",
            stack_rows(["field_name", "old_value", "new_value"], *change_exprs),
        )
        .filter("field_name IS NOT NULL")
    )


def lookup_versions_as_of(requests_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Join each request to the version of its ``employee_id`` valid at ``as_of_time``; ``found`` flags a match."""
    version_columns = ("change_id", "updated_at", "department", "salary", "is_active")
    joined_df = as_of_join(
        requests_df,
        changes_df.select("employee_id", *version_columns),
        keys=["employee_id"],
        left_order=("as_of_time", "request_id"),
        right_order=CHANGE_ORDER,
    )
    return joined_df.select(
        *requests_df.columns, F.isnotnull("change_id").alias("found"), *version_columns
    )
