"""Run the quality gate and the freshness check against the platform's tables."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from rosterlake.plans.platform import Platform
from rosterlake.quality.checks import QualityReport
from rosterlake.quality.configured import read_sql_checks
from rosterlake.quality.gate import run_gate
from rosterlake.quality.timeliness import freshness


def run_mart_quality_gate(
    platform: Platform, run_id: str, as_of: datetime
) -> QualityReport:
    """Check the published marts and write the audit row. The caller decides whether to ``enforce`` the report.

    If a mart is missing, its checks fail and the remaining checks still run.
    """
    settings = platform.settings
    marts = {
        name: table.read() for name, table in platform.marts.items() if table.exists()
    }
    custom_checks = (
        read_sql_checks(platform.spark, settings.checks_json)
        if settings.checks_json
        else []
    )
    max_age = timedelta(hours=settings.mart_max_age_hours)
    retries = settings.retries_of_checks
    report = run_gate(
        marts,
        platform.audit,
        run_id,
        as_of,
        max_age,
        custom_checks,
        enforce=False,
        retries=retries,
    )
    platform.audit.expose()
    return report


def check_raw_freshness(platform: Platform, as_of: datetime) -> DataFrame:
    """Return the freshness of the raw table, overall and per region."""
    return freshness(platform.raw.read(), as_of, platform.settings.source_limits)
