"""Reports on the records that load rules, such as the salary floor and high-water mark, exclude from the fact table."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.functions.cleaning import is_unparseable
from rosterlake.functions.times import seconds_between
from rosterlake.history.feed import filter_timestamped_changes
from rosterlake.ingest.consolidation import consolidate
from rosterlake.marts.models import qualifies_for_fact
from rosterlake.marts.staging import stage_records
from rosterlake.operators.joins import lookup_join
from rosterlake.operators.sequences import earlier_max, with_window_measures

CANDIDATE_FLOORS = (0, 25_000, 50_000, 75_000, 100_000)


def reconcile_runs(landed: DataFrame, salary_floor: int | Decimal = 0) -> DataFrame:
    """Count landed records by load outcome for each run and region. The outcome counts sum to ``landed``."""
    extract_keys = ["run_date", "source_region"]
    is_active = F.col("is_active")
    salary = F.col("salary")
    landed_counts = landed.groupBy(*extract_keys).agg(
        F.count("*").alias("landed"),
        F.count_if(is_unparseable("updated_at")).alias("set_aside"),
    )
    outcomes = {
        "not_active": ~is_active.eqNullSafe(True),
        "no_salary": is_active & salary.isNull(),
        "below_floor": is_active & (salary < salary_floor),
        "qualifying": qualifies_for_fact(salary_floor),
    }
    staged_counts = (
        stage_records(consolidate(landed), keep=extract_keys)
        .groupBy(*extract_keys)
        .agg(
            F.count("*").alias("staged"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in outcomes.items()
            ),
        )
    )
    overwritten = (F.col("landed") - F.col("set_aside") - F.col("staged")).alias(
        "overwritten"
    )
    return (
        landed_counts.join(staged_counts, extract_keys, "left")
        .fillna(0)
        .select(*landed_counts.columns, overwritten, *outcomes)
    )


def compute_floor_impact(
    current_employees: DataFrame, floors: Sequence[int] = CANDIDATE_FLOORS
) -> DataFrame:
    """Count the active employees kept, dropped for a low salary and dropped for a null one, by department and floor."""
    salary = F.col("salary")
    impacts = (
        F.struct(
            F.lit(floor).alias("salary_floor"),
            F.count_if(salary >= floor).alias("kept"),
            F.count_if(salary < floor).alias("dropped_low"),
            F.count_if(salary.isNull()).alias("dropped_null"),
            F.zeroifnull(F.sum(F.when(salary >= floor, salary))).alias("kept_salary"),
        )
        for floor in sorted(set(floors))
    )
    departments = (
        current_employees.filter("is_active")
        .groupBy("department")
        .agg(F.array(*impacts).alias("impacts"))
    )
    return departments.select("department", F.inline("impacts"))


def find_changes_below_watermark(changes: DataFrame) -> DataFrame:
    """Return qualifying changes at or below the high-water mark of earlier days, which a daily load would skip.

    A skipped change is ``superseded`` (no data is lost) if the employee already had a change at least as recent.
    """
    day = F.unix_date(F.to_date("received_at")).alias("day")
    qualifying_changes = (
        filter_timestamped_changes(changes)
        .filter(qualifies_for_fact())
        .select("change_id", "employee_id", "updated_at", day)
    )
    # This unpartitioned window is safe because its input has only one row per calendar day.
    earlier_days = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    watermarks = (
        qualifying_changes.groupBy("day")
        .agg(F.max("updated_at").alias("newest"))
        .select("day", F.max("newest").over(earlier_days).alias("high_water_mark"))
    )
    # Ties on updated_at go to the change received first. Rows within a day are sorted by updated_at, so a
    # preceding change with higher precedence must come from an earlier day.
    precedence = F.struct("updated_at", (-F.col("day")).alias("earliness"))
    order_by = ["day", "updated_at", "change_id"]
    measures = {"best": earlier_max(precedence)}
    windowed = with_window_measures(
        qualifying_changes, ["employee_id"], order_by, measures, tiebreaks=["change_id"]
    )
    return (
        lookup_join(windowed, watermarks, ["day"], "inner")
        .filter("updated_at <= high_water_mark")
        .select(
            "change_id",
            "employee_id",
            "updated_at",
            "high_water_mark",
            F.floor(seconds_between("updated_at", "high_water_mark"))
            .cast("bigint")
            .alias("seconds_behind"),
            F.coalesce(F.col("best") > precedence, F.lit(False)).alias("superseded"),
        )
    )
