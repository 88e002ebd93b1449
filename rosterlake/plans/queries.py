"""Platform jobs. Each reads source tables from a data folder and writes to its own scratch warehouse."""

import logging
from collections.abc import Sequence
from dataclasses import astuple, fields, replace
from datetime import datetime, timedelta
from decimal import Decimal
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.errors import TransformError
from rosterlake.functions.text import normalize_text
from rosterlake.functions.times import run_date_at
from rosterlake.ingest.extracts import LINEAGE_COLUMNS
from rosterlake.marts.staging import consolidate_latest_run
from rosterlake.plans import erasure
from rosterlake.plans.catalog import write_catalog
from rosterlake.plans.ingest import RAW_SCHEMA
from rosterlake.plans.intake import Intake
from rosterlake.plans.maintenance import run_maintenance
from rosterlake.plans.refresh import DailyPipeline, TableCounts
from rosterlake.plans.transform import TransformRun, select_models
from rosterlake.session import create_local_df, run_concurrently
from rosterlake.sources.deliveries import Delivery, TableDeliverySource
from rosterlake.sources.tables import (
    RECORD_FIELDS,
    REPORTING_TIME,
    has_table,
    read_table,
)
from rosterlake.storage.warehouse import Warehouse, create_scratch_table

log = logging.getLogger(__name__)

KNOWN_TABLES = (
    "landed_employees",
    "employee_changes",
    "stored_fact",
    "stored_versions",
    "check_runs",
    "stored_departments",
)
PII_TABLES = ("employee_changes", "landed_employees", "stored_fact", "stored_versions")

SALARY_UPPER_BOUND = Decimal(10) ** 22

# The unpartitioned ranking window processes only one row per department.
DEPARTMENT_OVERVIEW_SQL = """
    SELECT department, loaded_at, zeroifnull(staged_rows) AS staged_rows, zeroifnull(fact_rows) AS fact_rows,
        CAST(zeroifnull(salary_sum) AS decimal(38,6)) AS salary_sum, zeroifnull(heads) AS headcount,
        CAST(row_number() OVER (ORDER BY zeroifnull(heads) DESC, department) AS bigint) AS size_rank
    FROM (SELECT department, max(loaded_at) AS loaded_at FROM {marts}.dim_departments GROUP BY department)
    LEFT JOIN (SELECT department, count(*) AS staged_rows FROM {staging}.stg_employees GROUP BY department)
        USING (department)
    LEFT JOIN (SELECT department, count(*) AS fact_rows, sum(salary) AS salary_sum
               FROM {marts}.fct_employees_active GROUP BY department) USING (department)
    LEFT JOIN (SELECT department, sum(headcount) AS heads
               FROM {marts}.fct_employee_headcount_monthly GROUP BY department) USING (department)"""


def erase_former_employees(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = REPORTING_TIME,
    keeping_days: int = erasure.RETENTION_DAYS,
) -> DataFrame:
    """Erase former employees past retention from copies of the PII tables, and return erased and remaining counts."""
    warehouse = Warehouse.scratch(spark, "erasure")
    tables = [warehouse.table("personal", name) for name in PII_TABLES]
    run_concurrently(
        spark,
        [
            partial(table.replace, read_table(spark, data_dir, table.name))
            for table in tables
        ],
    )
    to_erase = erasure.find_due_for_erasure(
        warehouse.table("personal", "employee_changes").read(), as_of, keeping_days
    )
    summaries = (
        table.read().select(
            F.lit(table.name).alias("table_name"),
            F.lit(erased.rows).cast("bigint").alias("rows_erased"),
            F.count("*").alias("rows_left"),
            F.lit(erased.employees).cast("bigint").alias("employees_erased"),
            F.count_distinct(normalize_text("employee_id")).alias("employees_left"),
        )
        for table, erased in zip(
            tables,
            erasure.erase_employees(
                to_erase, warehouse.table("personal", "erased"), tables
            ),
            strict=True,
        )
    )
    return reduce(DataFrame.union, summaries)


def _count_row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return before, after, removed and added row counts, comparing rows as multisets and ignoring ``loaded_at``."""
    combined_df = before.withColumn("is_new", F.lit(False)).unionByName(
        after.withColumn("is_new", F.lit(True))
    )
    counts_df = combined_df.groupBy(*before.drop("loaded_at").columns).agg(
        F.count_if(~F.col("is_new")).alias("old"), F.count_if("is_new").alias("new")
    )
    count_exprs = ("old", "new", "greatest(old - new, 0)", "greatest(new - old, 0)")
    return counts_df.select(
        *(F.zeroifnull(F.sum(F.expr(expr))) for expr in count_exprs)
    )


def _count_unchanged_rows(rows: DataFrame) -> DataFrame:
    """Return the :func:`_count_row_changes` result for an unchanged table, using a count that reads no columns."""
    zero = F.lit(0).cast("bigint")
    return rows.select(F.count("*"), F.count("*"), zero, zero)


def _compute_control_totals(
    name: str, rows: DataFrame, key: str, amount_col: str
) -> DataFrame:
    return rows.select(
        F.lit(name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.count_distinct(key).alias("distinct_keys"),
        F.zeroifnull(F.sum(amount_col)).cast("decimal(38,6)").alias("control_total"),
    )
