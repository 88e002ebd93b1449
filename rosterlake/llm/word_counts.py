"""Compute exact word counts for a corpus and select the frequent words to keep in memory."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.llm.batches import (
    Batches,
    split_lowercase_words,
    map_text_batches,
    split_batches,
)

# Longer words are excluded from in-memory vocabularies and treated as rare words.
MAX_VOCAB_WORD_BYTES = 64

MAX_BROADCAST_WORDS = 2**19
COUNT_BATCH_BYTES = 8 * 1024**2


def count_words(texts: DataFrame) -> DataFrame:
    """Return each distinct ``word`` in a non-null ``text`` column with its ``count``."""

    def count_partition_words(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text", COUNT_BATCH_BYTES):
            words, counts = (
                split_lowercase_words(batch["text"])[0].value_counts().flatten()
            )
            yield pa.record_batch({"word": words.cast(pa.string()), "count": counts})

    return (
        map_text_batches(texts, count_partition_words, "word string, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def get_top_words(word_counts: DataFrame, limit: int) -> pa.Array:
    """Return the top ``limit`` words from :func:`count_words` by descending count, excluding overlong words."""
    top_rows = (
        word_counts.filter(_is_short_word())
        .orderBy(F.desc("count"), "word")
        .take(limit)
    )
    return pa.array([row.word for row in top_rows], pa.string())


def compute_frequency_bands(word_counts: DataFrame, *keys: str) -> pa.Table:
    """Count ``words`` and ``tokens``, grouped by any ``keys`` and by ``power``, which is ``floor(log2(count))``."""
    bands = word_counts.groupBy(*keys, (F.length(F.bin("count")) - 1).alias("power"))
    return bands.agg(
        F.count("*").alias("words"), F.sum("count").alias("tokens")
    ).toArrow()


def is_top_word(bands: pa.Table, limit: int) -> Column:
    """Return a predicate matching at most ``limit`` words in the top frequency ``bands``, excluding overlong words."""
    words_per_band = np.bincount(
        bands["power"].to_numpy(), bands["words"].to_numpy(), 62
    )
    words_at_or_above = np.cumsum(words_per_band[::-1])[::-1]
    return (
        F.col("count") >= 2 ** int(np.argmax(words_at_or_above <= limit))
    ) & _is_short_word()


def lookup_word_indices(
    distinct_words: pa.Array, vocab: pa.Array | pa.ChunkedArray
) -> np.ndarray:
    """Return each word's index in ``vocab``, or ``len(vocab)`` if missing. Neither input may contain duplicates."""
    # The vocabulary is usually the larger input, so use it as the probe side of the hash lookup.
    matches = pc.index_in(vocab, distinct_words).fill_null(-1).to_numpy()
    indices = np.full(len(distinct_words), len(vocab))
    indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
    return indices


def _is_short_word() -> Column:
    return F.octet_length("word") <= MAX_VOCAB_WORD_BYTES
