"""Count the words in a corpus and assign each to a class using exchange clustering.

The most frequent words form the core vocabulary. Spark aggregates their bigrams into a fixed-size matrix, which is
clustered with full exchange sweeps. Each non-core word's class is initialized from its nearest core words.
All words are then iteratively reassigned, using every bigram, until the likelihood converges: non-core words in
parallel on Spark, and core words sequentially. Class assignments (one byte per word) are broadcast at each step.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.llm.batches import (
    split_lowercase_words,
    map_text_batches,
    lengths_to_offsets,
    split_batches,
)
from rosterlake.llm.exchange import (
    count_class_bigrams,
    run_exchange_clustering,
    log_likelihood,
    neighbour_gains,
)
from rosterlake.llm.word_counts import (
    MAX_BROADCAST_WORDS,
    count_words,
    lookup_word_indices,
    get_top_words,
)
from rosterlake.llm.word_graph import AFTER, BEFORE, Block, WordGraph
from rosterlake.storage.scratch import temporary_scratch


@dataclass(frozen=True)
class ClusteringConfig:
    """Settings for word clustering.

    Attributes:
        classes: Number of word classes.
        core_words: Size of the core vocabulary, which is clustered first.
        sweeps: Maximum number of exchange sweeps for the initial core clustering.
        tolerance: Convergence threshold on the per-token log-likelihood gain of one iteration over all words.
    """

    classes: int = 32
    core_words: int = 1024
    sweeps: int = 8
    tolerance: float = 1e-3

    def __post_init__(self) -> None:
        if not 1 <= self.classes <= 254:
            raise ValueError(
                "A class is stored in one byte, so there can be 1 to 254 word classes."
            )

    @property
    def end(self) -> int:
        """The class of the end-of-text marker, which also precedes the first word of a text."""
        return self.classes

    @property
    def unknown(self) -> int:
        """The placeholder class for unassigned words."""
        return self.classes + 1

    @property
    def size(self) -> int:
        """The total number of classes, including ``end`` and ``unknown``."""
        return self.classes + 2


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded texts: the ``distinct`` words, the token ``ids`` in order, and token ``counts`` per text."""

    distinct: pa.Array
    ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize texts on ASCII whitespace, lowercasing ASCII letters."""
        words, counts = split_lowercase_words(texts)
        encoded = words.dictionary_encode()
        return cls(
            encoded.dictionary.cast(pa.string()), encoded.indices.to_numpy(), counts
        )

    def places_in(self, vocab: pa.Array) -> np.ndarray:
        """Return each token's index in ``vocab``, or ``len(vocab)`` for out-of-vocabulary tokens."""
        return lookup_word_indices(self.distinct, vocab)[self.ids]

    def between_ends(self, values: np.ndarray, end_marker: int) -> np.ndarray:
        """Return the per-token ``values`` with ``end_marker`` inserted before, between and after the texts."""
        return np.insert(values, lengths_to_offsets(self.counts), end_marker)


def cluster_words(
    texts: DataFrame,
    config: ClusteringConfig,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Return each distinct ``word`` in a non-null ``text`` column with its exact ``count`` and ``word_class``.

    ``max_broadcast_words`` affects only the query plan, not the result.
    """
    texts, spark = texts.select("text"), texts.sparkSession
    with temporary_scratch(count_words(texts)) as word_counts:
        core_vocab = get_top_words(word_counts, config.core_words)
        # The two symbols after the core words represent the end-of-text marker and any non-core word.
        bigrams = _count_core_bigrams(texts, core_vocab)
        classes = run_exchange_clustering(
            bigrams, len(core_vocab), config.classes, config.sweeps
        ).astype(np.uint8)
        gains = neighbour_gains(
            count_class_bigrams(bigrams, classes, config.size), config.classes
        )
        graph = WordGraph.build(
            texts, word_counts, core_vocab, classes[:-1], gains, max_broadcast_words
        )
    classes = _exchange_until_converged(
        graph,
        bigrams[:-1, :-1],
        np.r_[classes[:-1], _collect_classes(graph.blocks)],
        config,
    )
    broadcast_classes = spark.sparkContext.broadcast(classes)

    def assign_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word_classes = pa.array(
                broadcast_classes.value[batch["id"].to_numpy()], pa.int32()
            )
            yield batch.select(["word", "count"]).append_column(
                "word_class", word_classes
            )

    counts = bigrams[: len(core_vocab)].sum(axis=1).astype(np.int64)
    core_words = spark.createDataFrame(
        pa.table(
            {"word": core_vocab, "count": counts, "id": np.arange(len(core_vocab))}
        )
    )
    return graph.words.unionByName(core_words).mapInArrow(
        assign_classes, "word string, count long, word_class int"
    )


def count_bigrams(sequences: Iterator[np.ndarray], size: int) -> pa.RecordBatch:
    """Count one partition's bigrams over symbol ids less than ``size``.

    Returns the nonzero entries of a square matrix as a flat index (``cell``) and a ``count``.
    """
    counts = np.zeros(size * size, np.int64)
    for symbols in sequences:
        counts += np.bincount(
            symbols[:-1].astype(np.int64) * size + symbols[1:], minlength=len(counts)
        )
    return pa.record_batch(
        {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
    )


def collect_matrix(partial_counts: DataFrame, size: int) -> np.ndarray:
    """Sum the per-partition output of :func:`count_bigrams` and collect it as a dense matrix."""
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    matrix = np.zeros(size * size)
    matrix[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    return matrix.reshape(size, size)


def _count_core_bigrams(texts: DataFrame, core_vocab: pa.Array) -> np.ndarray:
    end_id = len(core_vocab)
    size = len(core_vocab) + 2

    def encode_batch(batch: pa.RecordBatch) -> np.ndarray:
        words, counts = split_lowercase_words(batch["text"])
        return np.insert(
            pc.index_in(words, core_vocab).fill_null(end_id + 1).to_numpy(),
            lengths_to_offsets(counts),
            end_id,
        )

    def count_partition_bigrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield count_bigrams(map(encode_batch, split_batches(batches, "text")), size)

    return collect_matrix(
        map_text_batches(texts, count_partition_bigrams, "cell long, count long"), size
    )


def _exchange_until_converged(
    graph: WordGraph,
    core_bigrams: np.ndarray,
    classes: np.ndarray,
    config: ClusteringConfig,
) -> np.ndarray:
    """Reassign all words until the likelihood converges, starting from ``classes`` (indexed by word id).

    Reassigning neighbouring words simultaneously can cancel out their gains. A step that lowers the likelihood is
    therefore rolled back, and if the loss exceeds the tolerance, later updates are split into twice as many rounds.
    """
    core_count = len(core_bigrams) - 1

    def get_symbol_classes() -> np.ndarray:
        return np.r_[classes[: core_count + 1], np.arange(config.classes)]

    def to_class_bigrams(counts: np.ndarray) -> np.ndarray:
        return count_class_bigrams(counts, get_symbol_classes(), config.size)

    bigrams = _count_all_bigrams(graph, core_bigrams, classes, config)
    num_rounds = 1
    threshold = config.tolerance * bigrams.sum()
    while True:
        start_likelihood = log_likelihood(to_class_bigrams(bigrams))
        rejected_loss = 0.0
        for round_index in range(num_rounds):
            new_classes = classes.copy()
            gains = neighbour_gains(to_class_bigrams(bigrams), config.classes)
            new_classes[core_count + 1 + round_index :: num_rounds] = (
                _find_best_classes(graph, classes, gains)[round_index::num_rounds]
            )
            new_bigrams = _count_all_bigrams(graph, core_bigrams, new_classes, config)
            if (
                gain := log_likelihood(to_class_bigrams(new_bigrams))
                - log_likelihood(to_class_bigrams(bigrams))
            ) > 0:
                classes, bigrams = new_classes, new_bigrams
            else:
                rejected_loss -= gain
        classes[:core_count] = run_exchange_clustering(
            bigrams, core_count, config.classes, 1, get_symbol_classes()
        )[:core_count]
        if rejected_loss > threshold and num_rounds < len(classes):
            num_rounds *= 2
        elif log_likelihood(to_class_bigrams(bigrams)) - start_likelihood <= threshold:
            return classes


def _find_best_classes(
    graph: WordGraph, classes: np.ndarray, gains: np.ndarray
) -> np.ndarray:
    """Return the best class for each non-core word, given the current classes of all its neighbours."""
    broadcast_classes = graph.blocks.sparkSession.sparkContext.broadcast(classes)

    def classify_blocks(blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
        for block in blocks:
            best_classes = block.best_classes(broadcast_classes.value, gains)
            yield pa.record_batch(
                {"first": block.ids[:1], "classes": [best_classes.tobytes()]}
            )

    try:
        return _collect_classes(
            graph.scan(classify_blocks, "first long, classes binary")
        )
    finally:
        broadcast_classes.destroy()


def _count_all_bigrams(
    graph: WordGraph,
    core_bigrams: np.ndarray,
    classes: np.ndarray,
    config: ClusteringConfig,
) -> np.ndarray:
    """Return the corpus-wide bigram matrix over core words, the end-of-text marker and non-core word classes."""
    first_id = len(core_bigrams)
    size = len(core_bigrams) + config.classes
    broadcast_classes = graph.blocks.sparkSession.sparkContext.broadcast(classes)

    def count_partition_bigrams(blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
        neighbour_counts = np.zeros((config.classes, 2, size), np.int64)
        for block in blocks:
            class_symbols = broadcast_classes.value[block.neighbours] + np.uint32(
                first_id
            )
            cells = (broadcast_classes.value[block.ids].astype(np.int64) * 2 * size)[
                block.owners
            ]
            cells += block.sides * size + np.where(
                block.neighbours < first_id, block.neighbours, class_symbols
            )
            neighbour_counts += (
                np.bincount(cells, block.counts, neighbour_counts.size)
                .astype(np.int64)
                .reshape(neighbour_counts.shape)
            )
        counts = np.zeros((size, size), np.int64)
        counts[:, first_id:], counts[first_id:, :first_id] = (
            neighbour_counts[:, BEFORE].T,
            neighbour_counts[:, AFTER, :first_id],
        )
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    try:
        bigrams = collect_matrix(
            graph.scan(count_partition_bigrams, "cell long, count long"), size
        )
    finally:
        broadcast_classes.destroy()
    bigrams[:first_id, :first_id] = core_bigrams
    return bigrams


def _collect_classes(blocks: DataFrame) -> np.ndarray:
    sorted_blocks = blocks.select("first", "classes").toArrow().sort_by("first")
    return np.frombuffer(b"".join(sorted_blocks["classes"].to_pylist()), np.uint8)
