"""Transform the raw table into the staging, mart and history models, and test each model."""

import uuid
from collections.abc import Collection, Mapping
from datetime import date, datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.errors import TransformError
from rosterlake.functions.times import timestamp_ntz_literal
from rosterlake.history.snapshots import snapshot_employees
from rosterlake.marts import models
from rosterlake.marts.fact import fact_load
from rosterlake.marts.staging import stage_records
from rosterlake.marts.targets import build_target_lookup
from rosterlake.operators.joins import Lookup
from rosterlake.plans.platform import STAGING_VIEW, Platform
from rosterlake.quality.checks import Check, CheckResult, run_checks
from rosterlake.quality.declared import build_model_tests, results_to_df
from rosterlake.session import run_concurrently
from rosterlake.storage.scratch import write_scratch
from rosterlake.storage.warehouse import Table

# The direct upstream dependencies of each model.
MODEL_DEPENDENCIES = {
    "raw": (),
    "targets": (),
    "staging": ("raw",),
    "enriched": ("staging", "targets"),
    "dim": ("staging", "targets"),
    "fact": ("enriched",),
    "headcount": ("fact",),
    "history": ("staging",),
}

# The models that can be selected for a rebuild, keyed by table or view name.
MODEL_BY_TABLE = {
    "department_targets": "targets",
    STAGING_VIEW: "staging",
    "dim_departments": "dim",
    "fct_employees_active": "fact",
    "fct_employee_headcount_monthly": "headcount",
    "snp_employees": "history",
}

# Tables within a step don't depend on each other and are written concurrently.
MODELS_BY_STEP = {
    "staging": ("raw", "targets", "staging", "enriched"),
    "fact": ("dim", "fact"),
    "history": ("headcount", "history"),
}

# Failing row counts of the tests run so far, keyed by test name.
Outcomes = Mapping[str, int]


def select_models(names: Collection[str], include_downstream: bool = False) -> set[str]:
    """Resolve table names to models, optionally including all downstream models. Unknown names raise an error."""
    if unknown := sorted(set(names) - set(MODEL_BY_TABLE)):
        raise TransformError(
            f"There is no model {', '.join(unknown)}; choose among {', '.join(MODEL_BY_TABLE)}."
        )
    selected = {MODEL_BY_TABLE[name] for name in names}
    for model, dependencies in MODEL_DEPENDENCIES.items():
        if include_downstream and selected.intersection(dependencies):
            selected.add(model)
    return selected


class TransformRun:
    """A single transform run. Its steps are idempotent and can be executed individually.

    Builds the ``selected`` models and reads the others from storage. All tables are written to a ``draft`` and
    published atomically, so a rejected or interrupted run has no effect on readers or later runs.
    """

    def __init__(
        self,
        platform: Platform,
        targets: DataFrame,
        run_date: date,
        run_time: datetime,
        draft: str | None = None,
        selected: Collection[str] = tuple(MODEL_DEPENDENCIES),
    ):
        self.test_results = platform.test_results
        self.platform = platform.drafting(draft or uuid.uuid4().hex)
        self.settings = platform.settings
        self.targets = targets
        self.run_date = run_date
        self.run_time = run_time
        self.selected = selected

    def run(self) -> dict[str, int]:
        """Run all build steps, then test and publish. Returns each mart's row count."""
        failure_counts = {}
        for step in MODELS_BY_STEP:
            failure_counts = self.build(step, failure_counts)
        self.test(failure_counts)
        return self.publish()

    def build(self, step: str, failure_counts: Outcomes) -> Outcomes:
        """Write the models of one step.

        In strict mode, models are tested immediately and the results are merged with ``failure_counts``. A model is
        skipped if any upstream model failed a test. Otherwise tests don't block the build, so they all run at the end.
        """
        if "raw" in MODELS_BY_STEP[step]:
            self._require_raw()
        to_build = [
            model
            for model in MODELS_BY_STEP[step]
            if model in self.selected and not self._is_tainted(model, failure_counts)
        ]
        to_write = [model for model in to_build if model in self._tables]
        writes = [
            partial(self._write, model, *map(self._read, MODEL_DEPENDENCIES[model]))
            for model in to_write
        ]
        run_concurrently(self.platform.spark, writes)
        return (
            {**failure_counts, **self._run_tests(to_build)}
            if self.settings.strict
            else failure_counts
        )

    def test(self, failure_counts: Outcomes) -> None:
        """Run the tests, unless the build steps already ran them, and record the results.

        Raises:
            TransformError: if a test failed in strict mode.
        """
        failure_counts = (
            failure_counts if self.settings.strict else self._run_tests(self.selected)
        )
        results = [
            CheckResult(test, failure_counts[test.name])
            for test in self._tests
            if test.name in failure_counts
        ]
        run_cols = F.lit(self.run_date).alias("run_date"), timestamp_ntz_literal(
            self.run_time
        ).alias("run_time")
        results_df = results_to_df(self.platform.spark, results).select(*run_cols, "*")
        self.test_results.append(
            results_df.coalesce(1), load_id=f"{self.run_date} {self.run_time}"
        )
        if self.settings.strict and (
            failed_tests := [
                result.check.name for result in results if not result.passed
            ]
        ):
            raise TransformError(f"Tests failed: {', '.join(failed_tests)}.")

    def publish(self, allow_empty: bool = False) -> dict[str, int]:
        """Publish all new table versions atomically and expose them to SQL users. Returns each mart's row count.

        Raises:
            TransformError: if a mart is empty and ``allow_empty`` is false. Readers still see the previous run.
        """
        platform = self.platform
        marts = [mart for mart in self.platform.marts.values() if mart.exists()]
        row_counts = run_concurrently(
            platform.spark, [mart.row_count for mart in marts]
        )
        counts_by_mart = {
            mart.name: count for mart, count in zip(marts, row_counts, strict=True)
        }
        if not allow_empty and (
            empty_marts := [name for name, count in counts_by_mart.items() if not count]
        ):
            raise TransformError(f"Marts without rows: {', '.join(empty_marts)}.")
        platform.warehouse.publish_draft()
        platform.attach([table for table in self._tables.values() if table.exists()])
        return counts_by_mart

    @cached_property
    def _tests(self) -> list[Check]:
        return build_model_tests(self.run_time.date())

    @cached_property
    def _tables(self) -> dict[str, Table]:
        platform = self.platform
        return {
            "raw": platform.raw,
            "targets": platform.targets,
            "history": platform.history,
            **platform.marts,
        }

    @cached_property
    def _staged(self) -> DataFrame:
        """The staging data, materialized once for the run's models and tests. Users query staging as a view."""
        return write_scratch(
            stage_records(self.platform.raw.read(), strict=self.settings.strict)
        ).rows

    @cached_property
    def _target_lookup(self) -> Lookup:
        return build_target_lookup(self._read("targets"))

    @cached_property
    def _enriched(self) -> DataFrame:
        return models.enrich_employees(self._staged, self._target_lookup)

    def _require_raw(self) -> None:
        raw = self.platform.raw
        if not raw.exists() or raw.read().isEmpty():
            raise TransformError(
                f"Table {raw} is missing or empty; ingest a run first."
            )

    def _write(self, model: str, *inputs: DataFrame) -> None:
        """Write a model's table from its ``MODEL_DEPENDENCIES``. The raw table is written by ingestion instead."""
        platform = self.platform
        settings = self.settings
        run_time = self.run_time
        match model, inputs:
            case "targets", _:
                platform.targets.replace(self.targets)
            case "dim", [staged, _]:
                platform.dimension.replace(
                    models.build_department_dimension(
                        staged, self._target_lookup, run_time
                    )
                )
            case "fact", [enriched]:
                load = fact_load(
                    platform.fact, settings.full_refresh, settings.partition_fact
                )
                load.apply(
                    models.build_active_fact(enriched, run_time, settings.salary_floor)
                )
            case "headcount", [fact]:
                platform.headcount.replace(
                    models.build_monthly_headcount(fact, run_time)
                )
            case "history", [staged]:
                snapshot_employees(platform.history, staged, self.run_date, run_time)

    def _read(self, model: str) -> DataFrame:
        if model in ("staging", "enriched"):
            return self._staged if model == "staging" else self._enriched
        return self._tables[model].read()

    def _run_tests(self, built: Collection[str]) -> Outcomes:
        tests = [test for test in self._tests if test.table in built]
        # The fact table's departments are validated against the dimension, even if the dimension wasn't rebuilt.
        required_models = (
            {*built, "dim"}
            if "fact" in built and self.platform.dimension.exists()
            else built
        )
        tables = {model: self._read(model) for model in required_models}
        return run_checks(
            self.platform.spark, tests, tables, self.settings.retries_of_checks
        ).failing_rows()

    def _is_tainted(self, model: str, failure_counts: Outcomes) -> bool:
        failed_models = {
            test.table for test in self._tests if failure_counts.get(test.name)
        }
        return any(
            dep in failed_models or self._is_tainted(dep, failure_counts)
            for dep in MODEL_DEPENDENCIES[model]
        )
