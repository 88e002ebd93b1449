"""The daily pipeline: ingest, transform and quality gate, resumable at any step."""

import logging
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.errors import RosterlakeError
from rosterlake.functions.times import end_of_day
from rosterlake.history.feed import EMPLOYEE_HISTORY
from rosterlake.operators.snapshot import HistoryTable
from rosterlake.plans.gate import run_mart_quality_gate
from rosterlake.plans.ingest import LandedRun
from rosterlake.plans.intake import Intake
from rosterlake.plans.platform import Platform
from rosterlake.plans.settings import Settings
from rosterlake.plans.transform import MODELS_BY_STEP, TransformRun
from rosterlake.sources.deliveries import DeliverySource, FolderDeliverySource
from rosterlake.sources.targets import read_targets_csv

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableCounts:
    """Table row counts after a run."""

    raw_rows: int = 0
    fact_employees: int = 0
    history_rows: int = 0
    open_versions: int = 0
    audit_rows: int = 0

    @classmethod
    def measure(cls, platform: Platform, raw_rows: int) -> "TableCounts":
        """Collect counts without scanning a large table. Each fact table employee is in exactly one headcount group."""
        [employee_count] = (
            platform.headcount.read().select(F.zeroifnull(F.sum("headcount"))).first()
        )
        version_counts = HistoryTable(
            platform.history, EMPLOYEE_HISTORY
        ).version_counts()
        return cls(
            raw_rows, employee_count, *version_counts, platform.audit.row_count()
        )


@dataclass(frozen=True)
class RunOutcome:
    """The result of a run: ``accepted``, ``refused`` at ingestion, or ``failed`` at a later step in strict mode.

    A run that wasn't accepted includes the ``reason`` and carries the ``counts`` of the last accepted run.
    """

    run_date: date
    status: str
    counts: TableCounts
    reason: str | None = None


def refresh_from_folders(spark: SparkSession, settings: Settings) -> list[RunOutcome]:
    """Bring the warehouse up to date with every run in the deliveries folder."""
    deliveries = FolderDeliverySource(spark, settings.required("deliveries_dir"))
    targets = read_targets_csv(spark, settings.required("targets_csv"))
    return DailyPipeline(Platform(spark, settings), deliveries, targets).run()


class DailyPipeline:
    """Runs the pending steps of each delivered run, oldest run first.

    Progress is checkpointed in the warehouse, so the pipeline can be restarted at any time: it resumes at the first
    incomplete step, and modifies no tables if all are complete. A rejected run triggers no downstream steps, and is
    reprocessed only when its files change.
    """

    def __init__(
        self, platform: Platform, deliveries: DeliverySource, targets: DataFrame
    ):
        self.platform = platform
        self.intake = Intake(platform, deliveries)
        self.targets = targets

    def run(self, stop_after: tuple[date, str] | None = None) -> list[RunOutcome]:
        """Process pending runs and return each run's outcome. ``stop_after`` is the last (run date, step) to execute.

        Raises:
            RosterlakeError: if a run fails its tests or the quality gate in strict mode. Raised once per failed run:
                the next invocation continues with later runs, which may contain corrected data.
        """
        outcomes, counts = [], TableCounts()
        for run_date, landed in self.intake.land().items():
            progress = self.intake.progress(run_date)
            later_run = self.intake.later_run(run_date)
            if progress.finished("failure"):
                outcomes.append(
                    RunOutcome(run_date, "failed", counts, progress.outcome("failure"))
                )
            elif landed.refusal or later_run:
                reason = (
                    landed.refusal or f"the later run {later_run} is already loaded"
                )
                log.warning("Run %s is refused: %s.", run_date, reason)
                outcomes.append(RunOutcome(run_date, "refused", counts, reason))
            elif progress.finished("counts") or self._finish(
                run_date, landed, stop_after
            ):
                counts = TableCounts(**progress.outcome("counts"))
                outcomes.append(RunOutcome(run_date, "accepted", counts))
            else:
                break
        return outcomes

    def _finish(
        self, run_date: date, landed: LandedRun, stop_after: tuple[date, str] | None
    ) -> bool:
        """Execute a run's remaining steps. Returns whether it completed without reaching ``stop_after``."""
        try:
            return all(
                (run_date, step) != stop_after
                for step in self._take_steps(run_date, landed)
            )
        except RosterlakeError as error:
            self.intake.progress(run_date).record("failure", str(error))
            raise

    def _take_steps(self, run_date: date, landed: LandedRun) -> Iterator[str]:
        """Execute the steps of a valid run, yielding each step's name once it has completed."""
        platform = self.platform
        progress = self.intake.progress(run_date)
        run_time = platform.settings.run_time or end_of_day(run_date)

        ingest_report = self.intake.load(run_date, landed)
        yield "raw"
        draft_id = progress.once("draft", lambda: uuid.uuid4().hex)
        transform = TransformRun(platform, self.targets, run_date, run_time, draft_id)
        failure_counts = {}
        for step in MODELS_BY_STEP:
            failure_counts = progress.once(
                step, partial(transform.build, step, failure_counts)
            )
            yield step
        final_steps = {
            "tests": partial(transform.test, failure_counts),
            # In non-strict mode, the quality gate reports an empty mart like any other failed check.
            "publish": partial(
                transform.publish, allow_empty=not platform.settings.strict
            ),
            "gate": partial(self._gate, run_date, run_time),
            "counts": lambda: asdict(
                TableCounts.measure(platform, ingest_report.rows_loaded)
            ),
        }
        for step, action in final_steps.items():
            progress.once(step, action)
            yield step

    def _gate(self, run_date: date, run_time: datetime) -> str:
        report = run_mart_quality_gate(self.platform, f"daily_{run_date}", run_time)
        if self.platform.settings.strict:
            report.enforce()
        return report.summary()
