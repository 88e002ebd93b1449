"""Read planning targets from a CSV file that planners maintain manually."""

from pyspark.sql import DataFrame, SparkSession

from rosterlake.sources.tables import SCHEMAS

# Standard CSV with a header. Whitespace is preserved; an empty field is null, and "" is an empty string.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_targets_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the targets as is. A header mismatch or a non-integer target fails the read."""
    # Spark also applies nullValue to quoted fields, so it must be something other than "".
    reader = spark.read.options(
        **CSV_OPTIONS,
        nullValue="\x00",
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST"
    )
    return reader.schema(SCHEMAS["department_targets"]).csv(path)
