"""Five-stage pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes a SparkSession, the previous stage's output, and the source table directory. All but the last
return exactly the ``documents`` columns. Each result is written to shared cluster storage and read back, so losing
an executor only recomputes part of one stage. Empty input produces empty output in every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.llm.decontamination import drop_contaminated
from rosterlake.llm.divergence import drop_low_quality
from rosterlake.llm.queries import MAX_BIT_DISTANCE, SHINGLE_WORDS, build_packing_plan
from rosterlake.llm.secret_scan import redact_secrets
from rosterlake.llm.simhash import drop_near_duplicates
from rosterlake.llm.tables import DOCUMENT_COLUMNS, read_corpus_table
from rosterlake.storage.scratch import write_scratch


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or atypical for their language.

    Null and empty texts are dropped. Duplicates are either all kept or all dropped.
    """
    return drop_low_quality(docs.select(*DOCUMENT_COLUMNS))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping one row with the lowest id per group. Null and empty texts form one group."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose own text contains a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), read_corpus_table(spark, sf_dir, "benchmark")
    )


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` for redacted rows. All rows are kept and nulls are preserved."""
    n_chars = F.when(F.col("n_secrets") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return (
        redact_secrets(docs.select(*DOCUMENT_COLUMNS))
        .withColumn("n_chars", n_chars)
        .drop("n_secrets")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and pack its chunks into sequences. Null or empty text yields only the end token."""
    return build_packing_plan(docs)


STAGES = [
    ("quality_rules", keep_prose),
    ("simhash_near_dedup", keep_one_of_each),
    ("benchmark_decontamination", keep_uncontaminated),
    ("secret_scan", hide_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the ``documents`` table."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = write_scratch(stage(spark, docs, sf_dir)).rows
    return docs
