"""Entity resolution for people with multiple employee IDs, which key-based deduplication can't detect."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.functions.text import normalize_text
from rosterlake.operators.components import connected_components
from rosterlake.operators.joins import lookup_join
from rosterlake.operators.near_text import find_pairs_within_one_edit
from rosterlake.storage.scratch import materialize

# An address used by more IDs than this is treated as a shared mailbox and excluded from matching.
MAX_IDS_PER_PERSON_EMAIL = 5


def cluster_by_email(
    tables: Sequence[DataFrame], max_ids: int = MAX_IDS_PER_PERSON_EMAIL
) -> DataFrame:
    """Assign each employee ID a ``cluster_id``: the smallest ID transitively linked to it by shared emails."""
    email_dfs = (
        df.select("employee_id", normalize_text("email").alias("address"))
        for df in tables
    )
    employee_emails = materialize(reduce(DataFrame.unionByName, email_dfs).distinct())
    linking_emails = (
        employee_emails.filter("address != ''")
        .groupBy("address")
        .count()
        .filter(F.col("count").between(2, max_ids))
    )
    # One edge from each ID to the address's smallest ID is enough to connect them all.
    min_id = F.min("employee_id").over(Window.partitionBy("address"))
    edges = lookup_join(
        employee_emails, linking_emails, ["address"], "left_semi"
    ).select("employee_id", min_id)
    return (
        employee_emails.select("employee_id")
        .distinct()
        .join(
            connected_components(edges).withColumnRenamed("node", "employee_id"),
            "employee_id",
            "left",
        )
        .select(
            "employee_id",
            F.coalesce("component", "employee_id").alias("cluster_id"),
            F.coalesce("size", F.lit(1)).alias("cluster_size"),
        )
    )


def find_duplicate_employees(current_df: DataFrame) -> DataFrame:
    """Find employee pairs with the same hire date and department whose emails are within an edit distance of one."""
    pairs = find_pairs_within_one_edit(
        current_df, "employee_id", ["hire_date", "department"], "email"
    )
    return pairs.withColumnsRenamed({"id_a": "employee_id_a", "id_b": "employee_id_b"})
