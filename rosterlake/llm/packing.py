"""Bin-pack documents into training sequences and report a lower bound on the number of sequences needed.

Pieces are hashed into partitions of a fixed expected size. Each partition is packed with best-fit decreasing and gets
a lower bound from dual-feasible functions. A partition that meets its bound is provably optimal and is not repacked.
The others are paired up: each pair merges its pieces, reruns best-fit decreasing and splits the resulting bins.
Packing operates only on lengths, never on tokens.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.llm.batches import (
    map_text_batches,
    lengths_to_offsets,
    pack_binary_column,
    concat_ranges,
    split_batches,
)
from rosterlake.llm.bins import best_fit_decreasing, lower_bound, renumber_bins, repack
from rosterlake.llm.columns import long_id, or_empty
from rosterlake.llm.tokenizing import distribute_encoder
from rosterlake.storage.scratch import write_scratch

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
PLACEMENT_SCHEMA = "_piece long, length long, bin long, offset long, partition long, partition_bins long, partition_bound long"

# A sequence id stores the partition-local bin in this many low bits, and the partition in the high bits.
BIN_BITS = 32


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise each ``text``, append ``end_id`` and split documents longer than ``capacity`` into pieces.

    The remainder comes first, followed by the full-length pieces. Returns ``doc_id``, ``piece`` (zero-based), ``start``
    (token offset in the document), ``length`` and ``ids`` (little-endian uint32). Null text is treated as empty and
    yields only the end id. Rows are split independently, even with null or duplicate ids. Other columns are ignored.
    """
    get_encoder = distribute_encoder(docs.sparkSession, tokenizer_path, end_id)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            yield _pieces(
                batch["doc_id"], *get_encoder().encode(batch["text"]), capacity
            )

    return map_text_batches(
        docs.select(long_id(), or_empty("text")), tokenize_batches, PIECE_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, *, partition_size: int = 8192, exchanges: int = 3
) -> DataFrame:
    """Assign each row to a sequence based on its ``length``. A length outside 1 to ``capacity`` fails the job.

    Adds ``sequence_id``, ``offset`` (contiguous from 0), ``partition`` and that partition's optimality certificate:
    ``partition_bins`` (sequences used) and ``partition_bound`` (a lower bound on sequences needed). Existing columns
    with those names are replaced; all others are preserved. A partition above its bound is repacked with up to
    ``exchanges`` others, which never increases the sequence count. Ties in length are broken by input order, duplicate
    rows are all assigned, and empty input returns no rows.
    """
    placement_cols = (
        "sequence_id",
        "offset",
        "partition",
        "partition_bins",
        "partition_bound",
    )
    # Materialise the generated ids so that they stay stable if tasks are recomputed.
    pieces, piece_count = write_scratch(
        pieces.drop(*placement_cols).withColumn(
            "_piece", F.monotonically_increasing_id()
        )
    )
    partition_count = max(1, math.ceil(piece_count / partition_size))
    placements = _pack_partitions(pieces, capacity, partition_count)
    # Pair partitions whose ids differ in one bit. Each round uses a new bit, so no pair is repeated.
    for bit in range(min(exchanges, (partition_count - 1).bit_length())):
        placements = write_scratch(placements).rows
        has_gap = F.col("partition_bins") > F.col("partition_bound")
        if placements.filter(has_gap).isEmpty():
            break
        pairs = placements.filter(has_gap).groupBy(
            F.col("partition").bitwiseAND(~(1 << bit))
        )
        placements = placements.filter(~has_gap).unionByName(
            pairs.applyInArrow(
                lambda pair: _repack_partition_pair(pair, capacity), PLACEMENT_SCHEMA
            )
        )
    placements = placements.withColumn(
        "sequence_id", F.shiftleft("partition", BIN_BITS) + F.col("bin")
    )
    return pieces.join(placements.select("_piece", *placement_cols), "_piece").drop(
        "_piece"
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per ``sequence_id``, with ``ids`` and per-piece ``doc_ids`` and ``lengths``.

    Group size is bounded by the number of tokens in a sequence.
    """
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return packed_pieces.groupBy("sequence_id").agg(
        F.aggregate(
            sorted_pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["length"].alias("lengths"),
    )


def _pieces(
    doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray, capacity: int
) -> pa.RecordBatch:
    doc_lengths = np.diff(offsets)
    piece_counts = -(-doc_lengths // capacity)
    doc_index = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_index = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    stop = (
        doc_lengths[doc_index] - (piece_counts[doc_index] - 1 - piece_index) * capacity
    )
    length = np.minimum(stop, capacity)
    columns = [
        doc_ids.take(doc_index),
        piece_index.astype(np.int32),
        stop - length,
        length,
        pack_binary_column(ids, lengths_to_offsets(length)),
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])


def _pack_partitions(
    pieces: DataFrame, capacity: int, partition_count: int
) -> DataFrame:
    def pack_partition(table: pa.Table) -> pa.Table:
        table = table.sort_by("_piece")
        bins = best_fit_decreasing(table["length"].to_numpy(), capacity)
        return _build_placement_table(
            table, bins, table["partition"][0].as_py(), capacity
        )

    length_error = F.raise_error(
        f"Every piece must have a length from 1 to {capacity}."
    )
    length = F.when(
        F.col("length").between(1, capacity), F.col("length").cast("long")
    ).otherwise(length_error)
    partition = F.pmod(F.xxhash64("_piece"), F.lit(partition_count))
    partitioned_pieces = pieces.select(
        "_piece", length.alias("length"), partition.alias("partition")
    )
    return partitioned_pieces.groupBy("partition").applyInArrow(
        pack_partition, PLACEMENT_SCHEMA
    )


def _repack_partition_pair(pair: pa.Table, capacity: int) -> pa.Table:
    """Repack two partitions together. The first gets the fuller half of the bins, which is easier to prove optimal."""
    partitions = np.unique(pair["partition"]).tolist()
    if len(partitions) == 1:
        return pair
    pair = pair.sort_by("_piece")
    sizes = pair["length"].to_numpy()
    global_bins = (pair["partition"].to_numpy() << BIN_BITS) + pair["bin"].to_numpy()
    bins = repack(sizes, renumber_bins(global_bins), capacity)
    fullest_first = np.argsort(-np.bincount(bins, sizes), kind="stable")
    masks = (np.isin(bins, half) for half in np.array_split(fullest_first, 2))
    return pa.concat_tables(
        _build_placement_table(
            pair.filter(mask), renumber_bins(bins[mask]), partition, capacity
        )
        for partition, mask in zip(partitions, masks, strict=True)
    )


def _build_placement_table(
    pieces: pa.Table, bins: np.ndarray, partition: int, capacity: int
) -> pa.Table:
    order = np.argsort(bins, kind="stable")
    bins, sizes = bins[order], pieces["length"].to_numpy()[order]
    offsets = lengths_to_offsets(sizes)[:-1]
    placements = {
        "length": sizes,
        "bin": bins,
        "offset": offsets - offsets[np.searchsorted(bins, bins)],
    }
    partition_stats = {
        "partition": partition,
        "partition_bins": bins[-1] + 1,
        "partition_bound": lower_bound(sizes, capacity),
    }
    stats_cols = {
        name: np.full(len(bins), value, np.int64)
        for name, value in partition_stats.items()
    }
    return pa.table(
        {"_piece": pieces["_piece"].take(order), **placements, **stats_cols}
    )
