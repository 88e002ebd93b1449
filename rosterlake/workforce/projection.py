"""Project department headcount assuming no new hires.

The model is a Markov chain with one state per department and one for "not employed". Transition probabilities are
estimated from historical month-to-month transitions; a state with no observed transitions is absorbing.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.functions.columns import stack_rows
from rosterlake.functions.times import month_diff
from rosterlake.storage.scratch import materialize
from rosterlake.workforce.months import MonthRange, add_months, build_month_spans
from rosterlake.workforce.movements import place


def project_headcount(
    changes: DataFrame, start: date, lookback_months: int = 12, months_ahead: int = 12
) -> DataFrame:
    """Project each department's monthly ``expected_headcount`` after ``start``, which must be a month start."""
    transitions = materialize(
        _get_observed_transitions(
            changes, MonthRange(add_months(start, -lookback_months - 1), start)
        )
    )
    probabilities = materialize(_estimate_transition_probabilities(transitions))
    # Accumulate each state's monthly counts in an array, so that a single chain of joins yields all months.
    initial_count = F.sum(
        F.when(F.isnull("destination"), F.col("spans")).otherwise(0.0)
    )
    states = transitions.groupBy("origin").agg(F.array(initial_count).alias("counts"))
    previous_counts = F.max(
        F.when(F.col("origin") == F.col("destination"), F.col("counts"))
    )
    updated_counts = F.array_append(
        previous_counts, F.sum(F.element_at("counts", -1) * F.col("chance"))
    )
    for _ in range(months_ahead):
        states = (
            probabilities.join(states, "origin")
            .groupBy("destination")
            .agg(updated_counts)
            .toDF("origin", "counts")
        )
    monthly_counts = states.select(
        "origin.department",
        F.posexplode("counts").alias("months_ahead", "expected_headcount"),
    )
    return monthly_counts.filter("department IS NOT NULL AND months_ahead > 0")


def _get_observed_transitions(changes: DataFrame, months: MonthRange) -> DataFrame:
    """Count spans and self-transitions (``stays``) by origin and destination. Final spans have a null destination."""
    # Wrap the department in a struct so that the "not employed" state (null department) still matches in joins.
    state = F.struct(place().alias("department"))
    next_state = F.lead(state).over(
        Window.partitionBy("employee_id").orderBy("span_start")
    )
    return (
        build_month_spans(changes, months, ["is_active", "department"])
        .withColumns({"origin": state, "destination": next_state})
        .groupBy("origin", "destination")
        .agg(
            F.count("*").alias("spans"),
            F.sum(month_diff("span_start", "span_end") - 1).alias("stays"),
        )
    )


def _estimate_transition_probabilities(transitions: DataFrame) -> DataFrame:
    """Estimate each transition's probability. Every state gets a self-transition row, even at probability zero."""
    probability = F.try_divide(
        "steps", F.sum("steps").over(Window.partitionBy("origin"))
    )
    return (
        transitions.select(
            "origin",
            stack_rows(
                ["destination", "steps"], ["origin", "stays"], ["destination", "spans"]
            ),
        )
        .filter("destination IS NOT NULL")
        .groupBy("origin", "destination")
        .agg(F.sum("steps").alias("steps"))
        .select(
            "origin", "destination", F.coalesce(probability, F.lit(1.0)).alias("chance")
        )
    )
