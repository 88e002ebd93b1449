"""Weekly maintenance: collect table row counts and prune expired extracts from the landing folder."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from rosterlake.ingest.landing import RETENTION_DAYS, Landing, StoredExtract
from rosterlake.plans.platform import Platform
from rosterlake.session import run_concurrently

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MaintenanceReport:
    """The row count of each table and the state of each landed extract before pruning."""

    inventory: dict[str, int]
    extracts: list[StoredExtract]

    @property
    def pruned(self) -> list[str]:
        """The names of the pruned extracts."""
        return [extract.name for extract in self.extracts if extract.expired]


def run_maintenance(
    tables: Mapping[str, DataFrame],
    landing: Landing,
    as_of: datetime,
    retention_days: int = RETENTION_DAYS,
) -> MaintenanceReport:
    """Count the rows of ``tables``, then prune extracts older than ``retention_days`` from the landing folder."""
    row_counts = run_concurrently(
        landing.table.spark, [df.count for df in tables.values()]
    )
    inventory = dict(zip(tables, row_counts, strict=True))
    log.info("Inventory: %s", inventory)
    return MaintenanceReport(inventory, landing.prune(as_of, retention_days))


def maintain_platform(platform: Platform, as_of: datetime) -> MaintenanceReport:
    """Compact the platform's log tables and run maintenance. Tables and schemas that don't exist yet are skipped."""
    log_tables = [
        table for table in (platform.test_results, platform.audit) if table.exists()
    ]
    run_concurrently(platform.spark, [table.compact for table in log_tables])
    platform.attach(log_tables)
    return run_maintenance(
        platform.relations(), platform.landing, as_of, platform.settings.retention_days
    )


def retired_folders(platform: Platform) -> list[str]:
    """List folders of pruned extracts and old table versions, left undeleted because earlier processes wrote them."""
    return [folder for table in platform.tables for folder in table.retired_folders()]
