"""Run the corpus operators with production parameters on the ``documents``, ``pages`` and ``benchmark`` tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.llm.class_lm import score_documents
from rosterlake.llm.decontamination import flag_contaminated
from rosterlake.llm.divergence import assess_quality
from rosterlake.llm.link_trust import ALLOW, BLOCK, UrlRule, filter_urls
from rosterlake.llm.packing import tokenize_and_split, pack_pieces
from rosterlake.llm.secret_scan import FORMAT_RULES, GENERIC_RULES, scan_secrets
from rosterlake.llm.simhash import find_near_duplicate_components
from rosterlake.llm.style_tree import extract_main_text
from rosterlake.llm.surrogates import replace_personal_data
from rosterlake.llm.tables import read_corpus_table
from rosterlake.llm.token_store import read_token_store, write_token_store
from rosterlake.storage.scratch import new_scratch_path

SEQUENCE_TOKENS = 2048
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4

URL_RULES = (
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)

# Set this for real data. The default secret is public, so it offers no protection against dictionary attacks.
SURROGATE_SECRET_SETTING = "spark.rosterlake.surrogateSecret"
DEMO_SECRET = "for trials only"


def get_tokenizer_path(filename: str) -> str:
    """Return the path of a tokenizer file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a class-based language model trained on a 90% split of the corpus."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return score_documents(read_corpus_table(spark, data_dir, "documents"), is_held_out)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, distances from its language's reference, and quality filter result."""
    return (
        assess_quality(read_corpus_table(spark, data_dir, "documents"))
        .select("row.doc_id", "*")
        .drop("row")
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Return each document piece's placement in sequences of 2048 byte-level BPE tokens, with a checksum of its ids."""
    pieces = tokenize_and_split(
        docs, get_tokenizer_path("byte_bpe_50k.json"), SEQUENCE_TOKENS, end_id=0
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`build_packing_plan` on all documents."""
    return build_packing_plan(read_corpus_table(spark, data_dir, "documents"))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the minimum id in its near-duplicate component."""
    docs = read_corpus_table(spark, data_dir, "documents")
    components = find_near_duplicate_components(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return components.select(
        "doc_id", hex_fingerprint.alias("fingerprint"), "component_id"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using ``URL_RULES``, falling back to its host's trust and distrust."""
    return filter_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogate values."""
    secret = spark.conf.get(SURROGATE_SECRET_SETTING, DEMO_SECRET)
    return replace_personal_data(
        read_corpus_table(spark, data_dir, "documents"), secret
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document contains a benchmark passage."""
    return flag_contaminated(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all secret spans in each document, plus per-kind counts and a digest of the generic ones.

    A generic span covers its rule's full match, so the span of an assignment starts at the keyword.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    rules = [
        *(rule._replace(whole_match=True) for rule in GENERIC_RULES),
        *FORMAT_RULES,
    ]
    return scan_secrets(read_corpus_table(spark, data_dir, "documents"), rules).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, read them back, and return each one's offset, token count and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    path = new_scratch_path(spark, "tokens")
    write_token_store(docs, path, get_tokenizer_path("word_bpe_49k.json"), end_id=2)
    return read_token_store(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
