"""Source table schemas and readers. Each table is a file or folder named ``<table>.parquet`` in the data folder."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from rosterlake.storage.folder import Folder

# Start date of the change feed, and the cutoff up to which the source tables are complete. Together they define
# the default reporting period.
FEED_START = date(2024, 1, 1)
REPORTING_TIME = datetime(2026, 1, 7)

# All fields of an employee record, and its non-key fields.
RECORD_FIELDS = (
    "employee_id",
    "email",
    "hire_date",
    "updated_at",
    "is_active",
    "department",
    "salary",
)
VALUE_FIELDS = RECORD_FIELDS[1:]

SCHEMAS = {
    "extract_files": "file_id bigint, run_date date, file_name string, header_line string, arrived_at timestamp_ntz",
    "extract_lines": "line_id bigint, file_id bigint, record_text string",
    "landed_employees": """
        record_id bigint, employee_id string, email string, hire_date string, updated_at string, is_active string,
        department string, salary string, source_region string, source_file string, ingested_at timestamp_ntz,
        run_date date""",
    "department_targets": "department string, target_avg_salary int, target_headcount int",
    "employee_changes": """
        change_id bigint, employee_id string, email string, hire_date date, updated_at timestamp_ntz,
        is_active boolean, department string, salary decimal(28,6), source_region string,
        received_at timestamp_ntz""",
    "stored_fact": """
        employee_id string, email string, hire_date date, updated_at timestamp_ntz, department string,
        salary decimal(28,6), cost_center string, loaded_at timestamp_ntz""",
    "stored_versions": """
        version_id bigint, employee_id string, email string, department string, salary decimal(28,6),
        is_active boolean, updated_at timestamp_ntz, valid_from timestamp_ntz, valid_to timestamp_ntz""",
    "record_requests": "request_id bigint, employee_id string, as_of_time timestamp_ntz",
    "quality_checks": """
        check_id bigint, check_name string, description string, severity string, target_table string,
        target_column string, rule_kind string, rule_args array<string>""",
    "check_results": "result_id bigint, run_id string, check_id bigint, failing_rows bigint, finished_at timestamp_ntz",
    "check_runs": """
        run_id string, generated_at timestamp_ntz, total_checks bigint, passed bigint, blocking_failures bigint,
        warnings bigint""",
}

MAX_BYTES_PER_BATCH = 256 * 1024**3

# By default, a file stream silently skips files last modified more than a week before the newest one it has seen.
FILES_OF_ANY_AGE = {"maxFileAge": "36500d"}


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the data folder exists and contains the table."""
    return Folder(spark, data_dir).holds(f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table, using its declared schema when available to avoid a schema inference job."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_bytes: int = MAX_BYTES_PER_BATCH
) -> DataFrame:
    """Read a source table as a file stream, with about ``max_bytes`` per micro-batch."""
    # File streams require a folder or a glob. The braces make the path a glob, so a single file also works.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        maxBytesPerTrigger=max_bytes, **FILES_OF_ANY_AGE
    )
    return reader.parquet(pattern)
