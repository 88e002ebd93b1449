"""Bigram graph of the non-core words, stored so that each exchange step is a scan without a shuffle.

Word ids are assigned in order: core words, the end-of-text marker, then all other words block by block. A block stores
the left and right neighbours of its words. Core words belong to no block, so the most frequent words don't cause skew.

The ids of frequent words are broadcast, so their bigrams are partitioned into blocks directly. Only bigrams that
contain a rare word are deferred until a join resolves their ids.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.llm.batches import (
    Batches,
    split_lowercase_words,
    map_text_batches,
    lengths_to_offsets,
    find_run_starts,
    split_batches,
)
from rosterlake.llm.word_counts import (
    is_top_word,
    lookup_word_indices,
    compute_frequency_bands,
)
from rosterlake.session import get_shuffle_parallelism
from rosterlake.storage.scratch import temporary_scratch, write_scratch

# Target number of tokens per block, which bounds a task's working memory.
BLOCK_TOKENS = 2**19

# An edge is packed into one integer. From high bits to low: owner word id, neighbour kind (two bits), neighbour id.
ID_BITS = 30
ID_MASK = 2**ID_BITS - 1
OWNER_SHIFT = ID_BITS + 2

# A token with no core neighbour also gets an edge to the nearest core word on each side, of kind ``DISTANT`` + side.
BEFORE, AFTER, DISTANT = 0, 1, 2


@dataclass(frozen=True)
class Block:
    """A range of word ``ids`` and their edges, stored as parallel arrays. ``owners`` holds indices into ``ids``."""

    ids: np.ndarray
    owners: np.ndarray
    sides: np.ndarray
    neighbours: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, edges: np.ndarray, counts: np.ndarray) -> "Block":
        """Decode the sorted edges of a contiguous range of word ids."""
        owners = edges >> OWNER_SHIFT
        ids = np.arange(owners[0], owners[-1] + 1)
        owners -= ids[0]
        low_bits = edges.astype(np.uint32)
        return cls(
            ids, owners, (low_bits >> ID_BITS) & AFTER, low_bits & ID_MASK, counts
        )

    def best_classes(self, classes: np.ndarray, gains: np.ndarray) -> np.ndarray:
        """Return the highest-gain class for each word, given its neighbours' ``classes`` (indexed by word id)."""
        width = len(gains)
        cells = self.owners * width
        cells += self.sides * (width // 2) + classes[self.neighbours]
        neighbour_counts = np.bincount(
            cells, self.counts, len(self.ids) * width
        ).reshape(-1, width)
        return (neighbour_counts @ gains).argmax(axis=1).astype(np.uint8)


@dataclass(frozen=True)
class WordGraph:
    """The non-core ``words`` (``word``, ``count``, ``id``) and the ``blocks`` that store their edges."""

    words: DataFrame
    blocks: DataFrame

    @classmethod
    def build(
        cls,
        texts: DataFrame,
        word_counts: DataFrame,
        core_vocab: pa.Array,
        core_classes: np.ndarray,
        gains: np.ndarray,
        max_broadcast_words: int,
    ) -> "WordGraph":
        """Count bigrams and initialize each block's ``classes`` from the nearest core words and end-of-text markers.

        ``word_counts`` must contain every ``word`` in the texts with its ``count``.
        """
        spark = texts.sparkSession
        first_id = len(core_vocab) + 1
        core_ids = pa.table({"word": core_vocab, "id": np.arange(len(core_vocab))})
        non_core_counts = word_counts.join(
            F.broadcast(spark.createDataFrame(core_ids)), "word", "left_anti"
        )
        bands = compute_frequency_bands(non_core_counts)
        words, block_starts = _assign_word_ids(
            non_core_counts, sum(bands["tokens"].to_pylist()), first_id
        )
        is_frequent = is_top_word(bands, max_broadcast_words)
        frequent_ids = (
            words.filter(is_frequent)
            .select("word", "id")
            .toArrow()
            .cast(core_ids.schema)
        )
        broadcast_vocab = spark.sparkContext.broadcast(
            pa.concat_tables([core_ids, frequent_ids]).combine_chunks()
        )

        def count_partition_edges(batches: Batches) -> Batches:
            for batch in split_batches(batches, "text"):
                token_ids, rare_words = _encode_texts(
                    batch["text"],
                    broadcast_vocab.value,
                    len(core_vocab),
                    block_starts[-1],
                )
                yield from _partition_or_defer_edges(
                    *_count_edges(token_ids, core_classes), rare_words, block_starts
                )

        def merge_block(parts: pa.Table) -> pa.Table:
            edges, counts = _merge_edge_counts(map(_decompress_edges, parts["edges"]))
            has_core_neighbour = (edges & ID_MASK) < first_id
            is_adjacent = (edges & (DISTANT << ID_BITS)) == 0
            block = Block.of(edges[has_core_neighbour], counts[has_core_neighbour])
            classes = block.best_classes(core_classes, gains)
            packed = _compress_edges(edges[is_adjacent], counts[is_adjacent])
            return pa.table(
                {
                    "first": block.ids[:1],
                    "classes": [classes.tobytes()],
                    "edges": [packed],
                }
            )

        edge_counts = map_text_batches(
            texts, count_partition_edges, "block long, edges binary, rare array<string>"
        )
        try:
            # Materialize the batch ids (the "slab" column) so they stay stable if tasks are retried.
            with temporary_scratch(
                edge_counts.withColumn("slab", F.monotonically_increasing_id())
            ) as materialized:
                direct_edges = materialized.filter("block IS NOT NULL").select(
                    "block", "edges"
                )
                deferred_edges = _partition_deferred_edges(
                    materialized.filter("block IS NULL"),
                    words.filter(~is_frequent),
                    block_starts,
                )
                by_block = (
                    direct_edges.unionByName(deferred_edges)
                    .repartition(get_shuffle_parallelism(spark), "block")
                    .groupBy("block")
                )
                blocks = write_scratch(
                    by_block.applyInArrow(
                        merge_block, "first long, classes binary, edges binary"
                    )
                ).rows
        finally:
            broadcast_vocab.destroy()
        return cls(words, blocks)

    def scan(
        self, func: Callable[[Iterator[Block]], Batches], schema: str
    ) -> DataFrame:
        """Apply ``func`` to the decoded blocks of each partition."""

        def process_partition(batches: Batches) -> Batches:
            return func(
                Block.of(*_decompress_edges(packed)) for [packed] in _rows(batches)
            )

        return map_text_batches(self.blocks.select("edges"), process_partition, schema)


def _assign_word_ids(
    word_counts: DataFrame, token_count: int, first_id: int
) -> tuple[DataFrame, np.ndarray]:
    """Hash-partition words into blocks and assign contiguous ids within each block.

    Returns the ``word``, ``count`` and ``id`` rows, and each block's first id followed by the exclusive upper bound.
    """
    bucketed = word_counts.withColumn(
        "block", F.pmod(F.xxhash64("word"), F.lit(token_count // BLOCK_TOKENS + 1))
    )
    block_sizes = bucketed.groupBy("block").count().toArrow().sort_by("block")
    block_starts = first_id + lengths_to_offsets(block_sizes["count"].to_numpy())
    _check_id_capacity(block_starts[-1])
    block_starts_df = word_counts.sparkSession.createDataFrame(
        pa.table({"block": block_sizes["block"], "first": block_starts[:-1]})
    )
    word_id = (
        F.col("first")
        + F.row_number().over(Window.partitionBy("block").orderBy("word"))
        - 1
    )
    words_with_ids = bucketed.join(F.broadcast(block_starts_df), "block").select(
        "word", "count", word_id.alias("id")
    )
    return write_scratch(words_with_ids).rows, block_starts


def _check_id_capacity(num_ids: int) -> None:
    if num_ids > ID_MASK:
        raise ValueError(
            f"Word ids have {ID_BITS} bits, too few for {num_ids} distinct words."
        )


def _encode_texts(
    texts: pa.Array, vocab: pa.Table, end_id: int, first_temp_id: int
) -> tuple[np.ndarray, pa.Array]:
    """Return the token ids, with ``end_id`` around each text, and the rare words (those missing from ``vocab``).

    Rare words get temporary ids starting at ``first_temp_id``, which are valid only within this batch.
    """
    words, lengths = split_lowercase_words(texts)
    encoded = words.dictionary_encode()
    distinct_words = encoded.dictionary.cast(pa.string())
    ids = np.r_[vocab["id"].to_numpy(), -1][
        lookup_word_indices(distinct_words, vocab["word"])
    ]
    rare_indices = np.flatnonzero(ids < 0)
    _check_id_capacity(first_temp_id + len(rare_indices))
    ids[rare_indices] = first_temp_id + np.arange(len(rare_indices))
    return np.insert(
        ids[encoded.indices.to_numpy()], lengths_to_offsets(lengths), end_id
    ), distinct_words.take(rare_indices)


def _count_edges(
    token_ids: np.ndarray, core_classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct edges of the non-core words and their counts."""
    end_id = len(core_classes) - 1
    non_core_positions = np.flatnonzero(token_ids > end_id)
    core_positions = np.flatnonzero(token_ids <= end_id)
    prev_ids, owners, next_ids = (
        token_ids[non_core_positions + offset] for offset in (-1, 0, 1)
    )
    edges = [
        _encode_edges(owners, BEFORE, prev_ids),
        _encode_edges(owners, AFTER, next_ids),
    ]
    interior_positions = non_core_positions[(prev_ids > end_id) & (next_ids > end_id)]
    # Only the class of a distant neighbour matters, so use the first word of each class as its representative.
    representatives = (core_classes[:, None] == core_classes).argmax(axis=1)
    next_core = core_positions.searchsorted(interior_positions)
    for side, nearest_core in ((BEFORE, next_core - 1), (AFTER, next_core)):
        edges.append(
            _encode_edges(
                token_ids[interior_positions],
                DISTANT + side,
                representatives[token_ids[core_positions[nearest_core]]],
            )
        )
    return np.unique(np.concatenate(edges), return_counts=True)


def _partition_or_defer_edges(
    edges: np.ndarray,
    counts: np.ndarray,
    rare_words: pa.Array,
    block_starts: np.ndarray,
) -> Batches:
    """Partition a batch's edges by block, deferring those that involve ``rare_words`` to one row with a null block."""
    is_deferred = np.maximum(edges >> OWNER_SHIFT, edges & ID_MASK) >= block_starts[-1]
    direct_edges = _partition_edges(
        edges[~is_deferred], counts[~is_deferred], block_starts
    )
    yield direct_edges.append_column(
        "rare", pa.nulls(len(direct_edges), pa.list_(rare_words.type))
    )
    if len(rare_words):
        deferred_edges = _compress_edges(edges[is_deferred], counts[is_deferred])
        word_list = pa.ListArray.from_arrays([0, len(rare_words)], rare_words)
        yield pa.record_batch(
            {
                "block": pa.nulls(1, pa.int64()),
                "edges": [deferred_edges],
                "rare": word_list,
            }
        )


def _partition_deferred_edges(
    deferred_edges: DataFrame, rare_words: DataFrame, block_starts: np.ndarray
) -> DataFrame:
    """Resolve each batch's rare word ids with a join, then partition its deferred edges by block."""
    batch_words = deferred_edges.select(
        "slab", F.posexplode("rare").alias("place", "word")
    )
    batch_words = batch_words.join(rare_words.hint("shuffle_hash"), "word")
    id_mapping = F.shiftleft(F.col("place").cast("long"), ID_BITS) + F.col("id")
    ids_by_batch = batch_words.groupBy("slab").agg(
        F.collect_list(id_mapping).alias("ids")
    )

    def resolve_temp_ids(
        id_mappings: pa.Scalar, packed: pa.Scalar
    ) -> tuple[np.ndarray, np.ndarray]:
        rare_ids, (edges, counts) = np.sort(
            id_mappings.values.to_numpy()
        ) & ID_MASK, _decompress_edges(packed)
        owners = edges >> OWNER_SHIFT
        neighbours = edges & ID_MASK
        for word_ids in (owners, neighbours):
            is_temp_id = word_ids >= block_starts[-1]
            word_ids[is_temp_id] = rare_ids[word_ids[is_temp_id] - block_starts[-1]]
        return (
            _encode_edges(owners, (edges >> ID_BITS) & (DISTANT | AFTER), neighbours),
            counts,
        )

    def partition_by_block(batches: Batches) -> Batches:
        for batch in batches:
            yield _partition_edges(
                *_merge_edge_counts(
                    map(resolve_temp_ids, batch["ids"], batch["edges"])
                ),
                block_starts,
            )

    edges_by_batch = deferred_edges.select("slab", "edges").repartition(
        get_shuffle_parallelism(deferred_edges.sparkSession), "slab"
    )
    return map_text_batches(
        edges_by_batch.join(ids_by_batch.hint("merge"), "slab").select("ids", "edges"),
        partition_by_block,
        "block long, edges binary",
    )


def _partition_edges(
    edges: np.ndarray, counts: np.ndarray, block_starts: np.ndarray
) -> pa.RecordBatch:
    """Split sorted edges into one compressed row per non-empty block."""
    bounds = edges.searchsorted(block_starts << OWNER_SHIFT)
    blocks = np.flatnonzero(np.diff(bounds))
    parts = [
        _compress_edges(edges[span], counts[span])
        for span in map(slice, bounds[blocks], bounds[blocks + 1])
    ]
    return pa.record_batch({"block": blocks, "edges": pa.array(parts, pa.binary())})


def _rows(batches: Batches) -> Iterator[tuple[pa.Scalar, ...]]:
    return (row for batch in batches for row in zip(*batch.columns, strict=True))


def _encode_edges(
    owners: np.ndarray, kinds: np.ndarray | int, neighbours: np.ndarray
) -> np.ndarray:
    return (owners << OWNER_SHIFT) | (kinds << ID_BITS) | neighbours


def _merge_edge_counts(
    parts: Iterator[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    edges, counts = map(np.concatenate, zip(*parts, strict=True))
    order = edges.argsort()
    edges = edges[order]
    starts = find_run_starts(edges)
    return edges[starts], np.add.reduceat(counts[order], starts)


def _compress_edges(edges: np.ndarray, counts: np.ndarray) -> bytes:
    """Compress sorted edges and their counts as byte planes, since most planes are nearly constant."""
    return zstandard.compress(
        np.stack([edges, counts], axis=1).view(np.uint8).T.ravel(), 1
    )


def _decompress_edges(packed: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    planes = np.frombuffer(zstandard.decompress(packed.as_py()), np.uint8).reshape(
        2, 8, -1
    )
    edges, counts = (
        np.stack(array_planes, axis=1).view(np.int64).ravel() for array_planes in planes
    )
    return edges, counts
