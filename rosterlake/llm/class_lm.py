"""Score documents with a class-based bigram language model, following Brown et al. (1992).

    P(word | previous word) = P(class of word | class of previous word) * P(word | its class)

Class transitions are interpolated with the class unigram distribution. Emissions use discounted counts, and the
probability mass of singleton tokens is reserved for unknown words. The vocabulary is a Spark table of any size:
frequent words are broadcast, and the rest are looked up with a join.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.llm.batches import (
    map_text_batches,
    lengths_to_offsets,
    pack_binary_column,
    split_batches,
    unpack_binary_column,
)
from rosterlake.llm.columns import long_id, or_empty
from rosterlake.llm.word_classes import (
    ClusteringConfig,
    Words,
    cluster_words,
    collect_matrix,
    count_bigrams,
)
from rosterlake.llm.word_counts import (
    MAX_BROADCAST_WORDS,
    is_top_word,
    compute_frequency_bands,
)
from rosterlake.operators.joins import salted_join
from rosterlake.storage.scratch import write_scratch

DEFAULT_CLUSTERING = ClusteringConfig()

DISCOUNT = 0.5
BASE_PSEUDO_COUNT = 0.1

# Per-document sums over in-vocabulary words: the word count, log smoothed counts and log discounted counts.
SUM_COLUMNS = ("known_words", "log_smoothed", "log_discounted")
TAGGED_SCHEMA = """doc_id long, held_out boolean, classes binary, rare array<struct<position: long, word: string>>,
    known_words double, log_smoothed double, log_discounted double"""


@dataclass(frozen=True)
class Vocabulary:
    """The output of :func:`cluster_words`, with a ``summary`` by word class and power-of-two frequency band."""

    words: DataFrame
    summary: pa.Table

    @classmethod
    def learn(
        cls,
        docs_df: DataFrame,
        clustering: ClusteringConfig,
        broadcast_words: int = MAX_BROADCAST_WORDS,
    ) -> "Vocabulary":
        """Build a vocabulary by counting and clustering all words in the documents."""
        words_df = write_scratch(
            cluster_words(docs_df, clustering, broadcast_words)
        ).rows
        return cls(words_df, compute_frequency_bands(words_df, "word_class"))

    def total(self, measure: str, group_column: str, min_length: int) -> np.ndarray:
        """Sum ``words`` or ``tokens``, grouped by ``word_class`` or ``power``."""
        return np.bincount(
            self.summary[group_column].to_numpy(),
            self.summary[measure].to_numpy(),
            min_length,
        )

    def is_frequent(self, max_words: int) -> Column:
        """Return a predicate that selects at most ``max_words`` of the most frequent short words."""
        return is_top_word(self.summary, max_words)


def score_documents(
    docs_df: DataFrame,
    held_out: Column,
    clustering: ClusteringConfig = DEFAULT_CLUSTERING,
    broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Train a model on the rows that are not ``held_out`` and use it to score the full ``text`` of every row.

    Text is tokenized by lowercasing A-Z, splitting on ASCII whitespace and appending one end token. Returns ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10
    probability under an add-0.1 unigram baseline), ``score`` (log10 probability under the model) and ``perplexity``.
    To score one corpus against another, union them and hold out the first. ``broadcast_words`` affects only the query
    plan.

    Null text is treated as empty and has only the end token; a null ``held_out`` is treated as false. Every row is
    counted regardless of its ID, including duplicates. With no training rows, every token is unknown. Empty input
    returns no rows, and other columns are ignored.
    """
    input_df = docs_df.select(
        long_id(),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        or_empty("text"),
    )
    vocabulary = Vocabulary.learn(
        input_df.filter("NOT held_out"), clustering, broadcast_words
    )
    tagged_df = write_scratch(
        _tag_word_classes(input_df, vocabulary, clustering, broadcast_words)
    ).rows

    def count_transitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sequences = (
            _build_class_sequence(chunk, clustering)[0]
            for chunk in split_batches(batches, "classes")
        )
        yield count_bigrams(sequences, clustering.size)

    train_df = tagged_df.filter("NOT held_out").select("classes", "patches")
    transition_counts = collect_matrix(
        train_df.mapInArrow(count_transitions, "cell long, count long"), clustering.size
    )
    transition_scores = _compute_transition_scores(
        transition_counts, vocabulary, clustering
    )

    def score_transitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "classes"):
            sequence, doc_offsets = _build_class_sequence(chunk, clustering)
            doc_scores = np.add.reduceat(
                transition_scores[sequence[:-1], sequence[1:]], doc_offsets
            )
            yield chunk.drop_columns(["classes", "patches"]).append_column(
                "log_steps", pa.array(doc_scores)
            )

    partial_scores_df = tagged_df.mapInArrow(
        score_transitions,
        tagged_df.drop("classes", "patches").schema.add("log_steps", "double"),
    )
    return _finalize_scores(
        partial_scores_df,
        vocabulary,
        text_count=int(transition_counts[clustering.end].sum()),
    )


def _tag_word_classes(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    clustering: ClusteringConfig,
    broadcast_words: int,
) -> DataFrame:
    """Compute each row's ``SUM_COLUMNS``, frequent-word ``classes`` and ``patches`` encoding its rare-word classes."""
    is_frequent = vocabulary.is_frequent(broadcast_words)
    broadcast_vocab = docs_df.sparkSession.sparkContext.broadcast(
        vocabulary.words.filter(is_frequent).toArrow()
    )

    def tag_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent_words, counts, classes = (
            column.combine_chunks() for column in broadcast_vocab.value.columns
        )
        terms = np.ones(len(counts)), *(
            np.log10(counts.to_numpy() + adjustment)
            for adjustment in (BASE_PSEUDO_COUNT, -DISCOUNT)
        )
        terms, classes = [np.r_[term, 0] for term in terms], np.r_[
            classes, clustering.unknown
        ].astype(np.uint8)
        for chunk in split_batches(batches, "text"):
            words = Words.of(chunk["text"])
            vocab_indices, offsets = words.places_in(
                frequent_words
            ), lengths_to_offsets(words.counts)
            doc_indices, rare_indices = np.repeat(
                np.arange(len(chunk)), words.counts
            ), np.flatnonzero(vocab_indices == len(frequent_words))
            fields = [
                rare_indices - offsets[doc_indices[rare_indices]],
                words.distinct.take(words.ids[rare_indices]),
            ]
            rare_words = pa.StructArray.from_arrays(fields, ["position", "word"])
            tag_columns = [
                pack_binary_column(classes[vocab_indices], offsets),
                pa.ListArray.from_arrays(
                    rare_indices.searchsorted(offsets), rare_words
                ),
            ]
            sums = [
                np.bincount(doc_indices, term[vocab_indices], len(chunk)).astype(float)
                for term in terms
            ]
            column_names = ["doc_id", "held_out", "classes", "rare", *SUM_COLUMNS]
            yield pa.record_batch(
                [chunk["doc_id"], chunk["held_out"], *tag_columns, *sums], column_names
            )

    # Materialize the generated row IDs so they stay stable if tasks are retried or recomputed.
    tagged_df = write_scratch(
        map_text_batches(docs_df, tag_batches, TAGGED_SCHEMA).withColumn(
            "row", F.monotonically_increasing_id()
        )
    ).rows
    rare_tokens_df = tagged_df.select("row", F.inline("rare"))
    rare_tokens_df = salted_join(
        rare_tokens_df, vocabulary.words.filter(~is_frequent), ["word"], "inner"
    )
    terms = F.lit(1.0), *(
        F.log10(F.col("count") + adjustment)
        for adjustment in (BASE_PSEUDO_COUNT, -DISCOUNT)
    )
    rare_agg_df = rare_tokens_df.groupBy("row").agg(
        F.collect_list(F.col("position") * 256 + F.col("word_class")).alias("patches"),
        *(
            F.sum(term).alias(f"rare_{name}")
            for name, term in zip(SUM_COLUMNS, terms, strict=True)
        ),
    )
    sums = (
        (F.col(name) + F.coalesce(f"rare_{name}", F.lit(0))).alias(name)
        for name in SUM_COLUMNS
    )
    token_count = (F.length("classes") + 1).cast("long").alias("n_tokens")
    return tagged_df.join(rare_agg_df, "row", "left").select(
        "doc_id", "held_out", token_count, "classes", "patches", *sums
    )


def _build_class_sequence(
    chunk: pa.RecordBatch, clustering: ClusteringConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return all word classes with end tokens around each document, and the offset of each one's leading end token."""
    classes, offsets = unpack_binary_column(chunk["classes"])
    classes = classes.copy()
    patches = chunk["patches"].flatten().to_numpy()
    classes[offsets[pc.list_parent_indices(chunk["patches"])] + patches // 256] = (
        patches % 256
    )
    return np.insert(classes, offsets, clustering.end), offsets[:-1] + np.arange(
        len(chunk)
    )


def _compute_transition_scores(
    transition_counts: np.ndarray, vocabulary: Vocabulary, clustering: ClusteringConfig
) -> np.ndarray:
    """Return ``log10(P(class | previous class) / discounted token count of class)`` for each pair of classes."""
    word_counts, token_counts = (
        vocabulary.total(measure, "word_class", clustering.size)
        for measure in ("words", "tokens")
    )
    class_counts = transition_counts.sum(axis=0)
    class_counts[clustering.end] += 1
    smoothed_counts = (
        transition_counts + clustering.size * class_counts / class_counts.sum()
    )
    unknown_prob = (vocabulary.total("words", "power", 1)[0] + 1) / (
        transition_counts.sum() + 2
    )
    probs = (
        (1 - unknown_prob)
        * smoothed_counts
        / smoothed_counts.sum(axis=1, keepdims=True)
    )
    probs[:, clustering.unknown] = unknown_prob
    probs /= np.where(word_counts > 0, token_counts - DISCOUNT * word_counts, 1)
    return np.log10(probs, where=probs > 0, out=np.full_like(probs, -np.inf))


def _finalize_scores(
    partial_scores_df: DataFrame, vocabulary: Vocabulary, text_count: int
) -> DataFrame:
    """Compute the final scores and perplexity. The end token is counted once per training document."""
    vocab_size, word_tokens = (
        sum(vocabulary.summary[measure].to_pylist()) for measure in ("words", "tokens")
    )
    end_is_known = min(text_count, 1)
    train_tokens = word_tokens + text_count
    log_total = math.log10(
        train_tokens + BASE_PSEUDO_COUNT * (vocab_size + end_is_known + 1)
    )
    token_count = F.col("n_tokens")
    known_count = F.col("known_words").cast("long")
    log_unknown = (token_count - 1 - known_count) * math.log10(BASE_PSEUDO_COUNT)
    log_counts = (
        F.col("log_smoothed") + log_unknown + math.log10(text_count + BASE_PSEUDO_COUNT)
    )
    score = F.col("log_steps") + F.col("log_discounted")
    return partial_scores_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (known_count + end_is_known).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (log_counts - token_count * log_total).alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / token_count).alias("perplexity"),
    )
