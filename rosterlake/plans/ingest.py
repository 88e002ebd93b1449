"""Daily ingestion: load a run's delivered files into the raw table."""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from rosterlake.errors import IngestionError
from rosterlake.ingest.consolidation import consolidate
from rosterlake.ingest.extracts import resolve_extra_column_names, with_extra_columns
from rosterlake.ingest.landing import Arrival
from rosterlake.ingest.validation import get_run_rejection_reasons
from rosterlake.plans.platform import Platform
from rosterlake.sources.deliveries import Delivery

log = logging.getLogger(__name__)

RAW_SCHEMA = """
    employee_id string, email string, hire_date string, updated_at timestamp_ntz, is_active string, department string,
    salary string, source_region string, source_file string, ingested_at timestamp_ntz"""


@dataclass(frozen=True)
class LandedRun:
    """Metadata for a run's valid extracts in the landing folder, and the run's rejection reason, if any."""

    parts: list[str]
    header_names: list[str]
    regions: list[str]
    row_count: int
    refusal: str | None

    @classmethod
    def of(cls, arrivals: Sequence[Arrival]) -> "LandedRun":
        """Summarize the landing results of a run's extracts."""
        landed = [arrival for arrival in arrivals if arrival.part]
        return cls(
            parts=[arrival.part for arrival in landed],
            header_names=sorted(
                {name for arrival in landed for name in arrival.file.header}
            ),
            regions=sorted({arrival.file.source_region for arrival in landed}),
            row_count=sum(arrival.file.row_count for arrival in landed),
            refusal="; ".join(
                get_run_rejection_reasons([arrival.file for arrival in arrivals])
            )
            or None,
        )


@dataclass(frozen=True)
class IngestReport:
    """Summary of an accepted run's load into the raw table."""

    table: str
    rows_loaded: int
    rows_collapsed: int
    regions: list[str]


def ingest_folder(platform: Platform, folder: str, run_date: date) -> IngestReport:
    """Ingest the CSV extracts in a folder and expose the new raw table to SQL users."""
    landed_runs = land_runs(
        platform, Delivery.from_folder(platform.spark, folder, run_date), [run_date]
    )
    report = load_raw(platform, landed_runs[run_date])
    platform.raw.expose()
    return report


def land_runs(
    platform: Platform, delivery: Delivery, run_dates: Iterable[date]
) -> dict[date, LandedRun]:
    """Validate the runs' extracts and land the valid ones. A backlog needs no more scans than a single run."""
    arrivals = platform.landing.land(delivery)
    return {
        run_date: LandedRun.of(
            [arrival for arrival in arrivals if arrival.file.run_date == run_date]
        )
        for run_date in run_dates
    }


def load_raw(platform: Platform, run: LandedRun) -> IngestReport:
    """Overwrite the raw table with the run's latest record per employee.

    One invalid extract rejects the whole run: the raw table is a full snapshot of all employees, so loading it
    without one region would drop that region's employees.

    Raises:
        IngestionError: if the run is rejected, listing every reason. The raw table is left unchanged.
    """
    if run.refusal:
        raise IngestionError(run.refusal)
    # Read only this run's extracts, so stale rows from a region that has stopped sending aren't carried forward.
    records = with_extra_columns(
        platform.landing.read(run.parts), resolve_extra_column_names(run.header_names)
    )
    latest_df = consolidate(
        records, keys=["employee_id"], tiebreaks=["source_file", "line_id"]
    )
    rows_loaded = platform.raw.replace(latest_df.drop("line_id", "file_id", "run_date"))
    report = IngestReport(
        str(platform.raw), rows_loaded, run.row_count - rows_loaded, run.regions
    )
    log.info("%s", report)
    return report
