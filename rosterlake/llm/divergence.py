"""Filter out documents that diverge from typical prose in their language. Uses only Spark expressions.

Each language's reference is learned from all its documents: the median share of each character class, which is robust
to outliers, and the shares of its most common words. A document's character and word histograms are compared with
these by Jensen-Shannon distance. The first detects all-caps text and symbol noise; the second, menus and keyword
lists. Only histograms and counts of candidate common words are shuffled, never the texts.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.functions.columns import stack_rows
from rosterlake.llm.columns import (
    WORD_PATTERN,
    with_columns_evaluated_once,
    let,
    extract_matches,
    or_empty,
    total,
)
from rosterlake.llm.text_statistics import (
    CHARACTER_CLASSES,
    count_character_classes,
    count_repeated_lines,
    count_repeated_words,
)
from rosterlake.operators.joins import Lookup, lookup_join
from rosterlake.storage.scratch import materialize

REFERENCE_FIELDS = ("char_shares", "common_words", "word_shares")

# Number of word hash buckets per language. When finding the top n words, a bucket is heavy if its count is at least
# HEAVY_BUCKET_SHARE of the nth largest bucket's. Both settings affect only performance, never results.
WORD_BUCKETS = 4096
HEAVY_BUCKET_SHARE = 0.25

# Histogram kinds per language: one for each character class, and one for words.
*CLASS_KINDS, WORD_KIND = range(len(CHARACTER_CLASSES) + 1)


@dataclass(frozen=True)
class DistanceThreshold:
    """Maximum distance between a histogram of ``n`` items and its reference: ``sqrt(distance² + chance / n)``.

    The second term allows for noise in small samples. With fewer than ``min_count`` items, any distance passes.
    """

    distance: float
    chance: float
    min_count: int

    def is_exceeded(self, distance: Column, sample_size: Column) -> Column:
        """Return true if the distance is non-null and exceeds the threshold for this sample size."""
        max_distance = F.sqrt(
            self.distance**2 + self.chance / F.greatest(sample_size, F.lit(1))
        )
        return F.coalesce(
            (sample_size >= self.min_count) & (distance > max_distance), F.lit(False)
        )


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for :func:`assess_quality` and settings for learning the references.

    ``lack_chance`` is the significance level for testing whether a text has too few common words for its length.
    """

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    characters: DistanceThreshold = DistanceThreshold(
        distance=0.15, chance=3.0, min_count=80
    )
    words: DistanceThreshold = DistanceThreshold(
        distance=0.22, chance=6.0, min_count=50
    )
    common_words: int = 16
    min_reference_documents: int = 10
    main_languages: int = 8
    lack_chance: float = 1e-3


DEFAULT_RULES = QualityRules()


def learn_references(docs: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Return ``n_documents`` and the ``REFERENCE_FIELDS`` for each ``lang`` with enough documents.

    ``common_words`` is a comma-separated list of the most frequent alphabetic words, with ties broken alphabetically.
    The first element of ``word_shares`` is the combined share of all other words.
    """
    texts = docs.select("lang", "text").filter(F.col("lang").isNotNull())
    texts = texts.filter(F.length("text") >= max(rules.characters.min_count, 1))
    histograms = materialize(_compute_histograms(texts))
    kind = F.col("kind")
    value = F.col("value")
    medians = (
        F.percentile(F.when(kind == class_kind, value / 1000), 0.5, F.col("count"))
        for class_kind in CLASS_KINDS
    )
    language_stats = histograms.groupBy("lang").agg(
        F.sum(F.when(kind == CLASS_KINDS[0], F.col("count"))).alias("n_documents"),
        F.array(*medians).alias("char_shares"),
        F.sum(F.when(kind == WORD_KIND, F.col("count"))).alias("all_words"),
    )
    buckets = histograms.filter(kind == WORD_KIND).select(
        "lang", _bucket_key(value), "count"
    )
    other_word_count = F.col("all_words") - total(F.col("top.count"), "long")
    return (
        language_stats.filter(F.col("n_documents") >= rules.min_reference_documents)
        .join(_find_common_words(texts, buckets, rules.common_words), "lang")
        .select(
            "lang",
            "n_documents",
            "char_shares",
            F.array_join("top.word", ",").alias("common_words"),
            _normalize_weights(F.array_prepend("top.count", other_word_count)).alias(
                "word_shares"
            ),
        )
    )


def assess_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    rules: QualityRules = DEFAULT_RULES,
) -> DataFrame:
    """Assess each row's full ``text``. Return the original ``row`` as a struct, its metrics, and a ``kept`` flag.

    ``base_failed`` marks texts with too few words, or too many in repeated n-grams. Any other text is kept unless its
    ``char_distance`` or ``word_distance`` from its ``lang`` reference exceeds the threshold, or it lacks that
    language's common words. Since labels can be wrong, it is also kept if it matches one of the ``main_languages``,
    those with the most documents. If ``references`` is not provided, it is learned from ``docs``.

    Null text is treated as empty and fails. A null ``lang`` must match a main language; a language without a reference
    is checked against the base rules only. In both cases the distances are null. Rows are evaluated independently,
    regardless of ids or duplicates, and empty input returns no rows.
    """
    references = Lookup.measure(
        learn_references(docs, rules) if references is None else references
    )
    text = F.col("text")
    words = F.col("words")
    class_counts = F.col("classes")
    df = references.join(
        docs.select(F.struct("*").alias("row"), "lang", or_empty("text")),
        ["lang"],
        "left",
    )
    df = with_columns_evaluated_once(
        df,
        words=extract_matches(text, WORD_PATTERN),
        classes=count_character_classes(text),
        length=F.length(text),
    )
    df = with_columns_evaluated_once(
        df,
        n_words=F.size(words).cast("long"),
        n_repeat_words=count_repeated_words(words, rules.repeat_window).cast("long"),
        distances=_reference_distances(F.struct(*REFERENCE_FIELDS)),
    )

    def diverges(distances: Column) -> Column:
        chars_diverge = rules.characters.is_exceeded(
            distances["char_distance"], F.col("length")
        )
        words_diverge = rules.words.is_exceeded(
            distances["word_distance"], F.col("n_words")
        )
        lacks_common_words = _lacks_common_words(
            distances["other_share"], distances["usual_share"], rules
        )
        return chars_diverge | words_diverge | lacks_common_words

    main_references = _top_references(references.rows, rules.main_languages)
    matches_own_lang = (
        F.col("lang").isNotNull() | (F.size(main_references) == 0)
    ) & ~diverges(F.col("distances"))
    matches_main_lang = F.exists(
        main_references,
        lambda reference: ~let(_reference_distances(reference), diverges),
    )
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < rules.min_words) | too_repetitive
    return df.select(
        "row",
        "n_words",
        (F.col("length") - class_counts["space"] - class_counts["line_break"])
        .cast("long")
        .alias("word_chars"),
        class_counts["symbol"].cast("long").alias("n_symbols"),
        count_repeated_lines(text).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & (matches_own_lang | matches_main_lang)).alias("kept"),
        "distances.char_distance",
        "distances.word_distance",
    )


def drop_low_quality(docs: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Drop rows that fail :func:`assess_quality`, preserving all columns."""
    return assess_quality(docs, rules=rules).filter("kept").select("row.*")


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the distance (0 to 1) between two equal-length weight arrays, or null if either sums to zero."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p == 0, 0.0).otherwise(p * F.log2(2 * p / (p + q)))

    terms = F.zip_with(
        _normalize_weights(left),
        _normalize_weights(right),
        lambda p, q: kl_term(p, q) + kl_term(q, p),
    )
    return F.sqrt(F.abs(total(terms)) / 2)


def _normalize_weights(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        return let(
            total(values),
            lambda weight_sum: F.transform(
                values, lambda value: F.try_divide(value, weight_sum)
            ),
        )

    return let(weights, divide_by_sum)


def _compute_histograms(texts: DataFrame) -> DataFrame:
    """Compute the ``count`` per ``lang``, ``kind`` and ``value`` in a single scan.

    The ``CLASS_KINDS`` count documents by the class's share in thousandths, and ``WORD_KIND`` counts words by bucket.
    """
    # Rounding limits each class to 1001 distinct shares, so the exact median needs little memory.
    shares = (
        F.round(F.col("classes")[name] / F.col("length"), 3)
        for name in CHARACTER_CLASSES
    )
    thousandths = (F.round(1000 * share).cast("long") for share in shares)
    class_rows = (
        (F.lit(kind), share, F.lit(None))
        for kind, share in zip(CLASS_KINDS, thousandths, strict=True)
    )
    word_row = F.lit(WORD_KIND), F.lit(None), extract_matches("text", WORD_PATTERN)
    return (
        with_columns_evaluated_once(
            texts,
            classes=count_character_classes(F.col("text")),
            length=F.length("text"),
        )
        .select("lang", stack_rows(["kind", "share", "words"], *class_rows, word_row))
        .select("lang", "kind", "share", F.explode_outer("words").alias("word"))
        .filter("share IS NOT NULL OR word IS NOT NULL")
        .groupBy("lang", "kind", F.coalesce("share", _word_bucket()).alias("value"))
        .count()
    )


def _word_bucket() -> Column:
    return F.pmod(F.xxhash64("word"), F.lit(WORD_BUCKETS))


def _bucket_key(bucket: Column) -> Column:
    """Hash the language and bucket into a single join key. A collision only causes extra words to be counted."""
    return F.xxhash64("lang", bucket).alias("bucket_key")


def _find_common_words(texts: DataFrame, buckets: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top`` alphabetic words per ``lang`` with their exact counts, most frequent first.

    A bucket's count is an upper bound on each of its words' counts. Words in heavy buckets are counted first, and
    other buckets are pruned if their count is below that of the nth-ranked word. In prose this prunes all of them,
    so rare words are not shuffled.
    """
    count_window = Window.partitionBy("lang").orderBy(F.desc("count"))
    nth_largest = F.zeroifnull(F.nth_value("count", max(top_n, 1)).over(count_window))
    buckets = materialize(
        buckets.withColumn(
            "is_heavy", F.col("count") >= HEAVY_BUCKET_SHARE * nth_largest
        )
    )
    top_words = materialize(
        _filter_top_words(
            _count_words(texts, Lookup.measure(buckets.filter("is_heavy"))), top_n
        )
    )

    cutoffs = top_words.filter(F.col("rank") == top_n).select(
        "lang", F.col("count").alias("to_reach")
    )
    light_buckets = lookup_join(
        buckets.filter("NOT is_heavy"), cutoffs, ["lang"], "left"
    )
    candidate_buckets = Lookup.measure(
        light_buckets.filter(F.col("count") >= F.zeroifnull("to_reach"))
    )
    if candidate_buckets.row_count:
        candidate_words = _filter_top_words(
            _count_words(texts, candidate_buckets), top_n
        )
        top_words = _filter_top_words(
            top_words.union(candidate_words).drop("rank").distinct(), top_n
        )
    return top_words.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("rank", "word", "count"))).alias("top")
    )


def _count_words(texts: DataFrame, buckets: Lookup) -> DataFrame:
    """Count by ``lang`` and ``word`` within the buckets, or count all words if the buckets can't be broadcast."""
    word = F.explode(extract_matches("text", WORD_PATTERN)).alias("word")
    if buckets.is_small:
        words = buckets.join(texts, ["lang"], "left_semi").select("lang", word)
        words = buckets.join(
            words.select("*", _bucket_key(_word_bucket())), ["bucket_key"], "left_semi"
        )
    else:
        words = texts.select("lang", word)
    return words.groupBy("lang", "word").count()


def _filter_top_words(word_counts: DataFrame, top_n: int) -> DataFrame:
    is_alphabetic = F.col("word").rlike(r"\A[\p{L}\p{M}]+\z")
    # Spark applies the rank limit per task before the window shuffle, so skew from a large language is not a problem.
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(
            F.desc(is_alphabetic), F.desc("count"), "word"
        )
    )
    return (
        word_counts.withColumn("rank", rank)
        .filter(F.col("rank") <= top_n)
        .filter(is_alphabetic)
    )


def _top_references(references: DataFrame, top_n: int) -> Column:
    top_rows = references.orderBy(F.desc("n_documents"), "lang").limit(top_n).collect()
    reference_array = F.array(
        *(
            F.struct(*(F.lit(row[name]) for name in REFERENCE_FIELDS))
            for row in top_rows
        )
    )
    return reference_array.cast(
        "array<struct<char_shares: array<double>, common_words: string, word_shares: array<double>>>"
    )


def _reference_distances(reference: Column) -> Column:
    """Compute character and word distances from a reference, plus observed and expected shares of uncommon words."""

    def build_histogram(ranks: Column) -> Column:
        def count_rank(_: Column, rank: Column) -> Column:
            other_count = F.size("words") - F.size(ranks)
            return F.when(rank == 0, other_count).otherwise(
                F.size(ranks) - F.size(F.array_remove(ranks, rank))
            )

        return F.transform(reference["word_shares"], count_rank)

    ranks = F.array_remove(
        F.transform(
            "words", lambda word: F.find_in_set(word, reference["common_words"])
        ),
        0,
    )
    char_counts = F.array(*(F.col("classes")[name] for name in CHARACTER_CLASSES))

    def compute_metrics(word_counts: Column) -> Column:
        return F.struct(
            jensen_shannon_distance(char_counts, reference["char_shares"]).alias(
                "char_distance"
            ),
            jensen_shannon_distance(word_counts, reference["word_shares"]).alias(
                "word_distance"
            ),
            F.try_divide(F.get(word_counts, 0), F.size("words")).alias("other_share"),
            F.get(_normalize_weights(reference["word_shares"]), 0).alias("usual_share"),
        )

    return let(let(ranks, build_histogram), compute_metrics)


def _lacks_common_words(
    other_share: Column, expected_other_share: Column, rules: QualityRules
) -> Column:
    """Return true if the combined share of common words is significantly below its expected value.

    In a short text, sampling noise in the per-word counts is as large as the distance of a text with no common words.
    Their sum is much less noisy, and the Chernoff bound limits the probability of such a low sum in ``n_words`` words.
    """
    observed = (other_share, 1 - other_share)
    expected = (expected_other_share, 1 - expected_other_share)
    n_words = F.col("n_words")
    chernoff_exponent = n_words * sum(
        F.when(p > 0, p * F.log(F.try_divide(p, q))).otherwise(0)
        for p, q in zip(observed, expected)
    )
    is_significant = (other_share > expected_other_share) & (
        chernoff_exponent > -math.log(rules.lack_chance)
    )
    exceeds_distance = (
        jensen_shannon_distance(F.array(*observed), F.array(*expected))
        > rules.words.distance
    )
    return F.coalesce(
        (n_words >= rules.words.min_count) & is_significant & exceeds_distance,
        F.lit(False),
    )
