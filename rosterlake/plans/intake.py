"""Ingest delivered runs, oldest first, and reprocess rejected runs when their files change."""

from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.plans.ingest import IngestReport, LandedRun, land_runs, load_raw
from rosterlake.plans.platform import Platform
from rosterlake.plans.progress import ProgressStore, with_retries
from rosterlake.session import create_local_df
from rosterlake.sources.deliveries import DeliverySource

PROGRESS_FOLDER = "_progress"


@dataclass(frozen=True)
class IntakeOutcome:
    """A run's current landing result and ingestion ``status``.

    The status is ``accepted`` if loaded as first delivered, ``recovered`` if loaded after a correction, ``outdated``
    if valid but a later run was already loaded, or ``refused`` if it failed validation.
    """

    status: str
    landed: LandedRun


class Intake:
    """Ingests all runs. Validation results and progress are stored in the warehouse, so any process can resume."""

    def __init__(self, platform: Platform, deliveries: DeliverySource):
        self.platform = platform
        self.deliveries = deliveries
        self._folder = platform.warehouse.folder / PROGRESS_FOLDER

    def run(self) -> dict[date, IntakeOutcome]:
        """Land new or corrected runs, and load each valid run unless it would overwrite newer data."""
        outcomes = {}
        for run_date, landed in self.land().items():
            if landed.refusal or self.later_run(run_date):
                status = "refused" if landed.refusal else "outdated"
            else:
                self.load(run_date, landed)
                status = (
                    "recovered"
                    if len(self.progress(run_date).folder.matches("land-*")) > 1
                    else "accepted"
                )
            outcomes[run_date] = IntakeOutcome(status, landed)
        return outcomes

    def account_for(self, outcomes: dict[date, IntakeOutcome]) -> DataFrame:
        """Return each run's ``outcome`` and ``in_raw`` flag, plus ``landed_rows`` and ``employees`` for valid runs."""
        valid = {
            run_date: outcome
            for run_date, outcome in outcomes.items()
            if outcome.status != "refused"
        }
        raw_date = max(
            (
                run_date
                for run_date, outcome in valid.items()
                if outcome.status != "outdated"
            ),
            default=None,
        )
        runs = [
            (run_date, outcome.status, run_date == raw_date)
            for run_date, outcome in outcomes.items()
        ]
        records = self.platform.landing.read(
            part for outcome in valid.values() for part in outcome.landed.parts
        )
        counts = F.count("*").alias("landed_rows"), F.count_distinct(
            "employee_id"
        ).alias("employees")
        runs = create_local_df(
            self.platform.spark, runs, "run_date date, outcome string, in_raw boolean"
        )
        return runs.join(
            records.groupBy("run_date").agg(*counts), "run_date", "left"
        ).fillna(0)

    def land(self) -> dict[date, LandedRun]:
        """Validate and land new or changed runs in one batch. Returns all runs."""
        steps = {
            run_date: self._landing_step(run_date, fingerprint)
            for run_date, fingerprint in self.deliveries.runs().items()
        }
        if pending := [
            run_date
            for run_date, step in steps.items()
            if not self.progress(run_date).finished(step)
        ]:
            landed_runs = with_retries(
                "land",
                lambda: land_runs(
                    self.platform, self.deliveries.open(pending), pending
                ),
            )
            for run_date in pending:
                self.progress(run_date).record(
                    steps[run_date], asdict(landed_runs[run_date])
                )
        return {
            run_date: LandedRun(**self.progress(run_date).outcome(step))
            for run_date, step in steps.items()
        }

    def load(self, run_date: date, landed: LandedRun) -> IngestReport:
        """Mark a valid run as accepted and overwrite the raw table with it, skipping completed steps."""
        progress = self.progress(run_date)
        progress.once("accepted", lambda: asdict(landed))
        return IngestReport(
            **progress.once("raw", lambda: asdict(load_raw(self.platform, landed)))
        )

    def later_run(self, run_date: date) -> date | None:
        """Return the latest accepted run date after this one, or None if there is none or this run is accepted."""
        if self.progress(run_date).finished("accepted"):
            return None
        accepted = (
            date.fromisoformat(path.partition("/")[0])
            for path in self._folder.matches("*/accepted.json")
        )
        return max(
            (accepted_date for accepted_date in accepted if accepted_date > run_date),
            default=None,
        )

    def progress(self, run_date: date) -> ProgressStore:
        """Return the store that tracks a run's completed steps."""
        return ProgressStore(self._folder / str(run_date))

    def _landing_step(self, run_date: date, fingerprint: str) -> str:
        """Return the landing checkpoint name. File changes trigger a new landing only until the run is accepted."""
        return (
            "accepted"
            if self.progress(run_date).finished("accepted")
            else f"land-{fingerprint}"
        )
