"""Near-duplicate detection with SimHash. No pair of fingerprints within the Hamming radius is missed.

Fingerprints are deduplicated first, so any number of exact duplicates costs one row. When split into ``b`` blocks, two
fingerprints within distance ``r`` match on at least ``b - r`` blocks, so each such combination is used as a bucket key.
Buckets are searched with bit-sliced comparisons and emit only spanning edges. To handle skew, an oversized bucket is
split into slices, and each pair of slices is compared in a separate tile.
"""

import math
from collections.abc import Iterator
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.llm.batches import (
    split_lowercase_words,
    map_text_batches,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    split_batches,
    unpack_binary_column,
)
from rosterlake.llm.bit_slices import find_components_within_groups
from rosterlake.llm.columns import MAX_ID, ROW_KEY, long_id, or_empty, row_key
from rosterlake.operators.components import connected_components
from rosterlake.operators.joins import Lookup, lookup_join
from rosterlake.session import get_shuffle_parallelism
from rosterlake.storage.scratch import write_scratch

HASH_SEED = 42
SHINGLING_BYTES = 2 * 1024**2
BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)

# These settings only control how the work is partitioned. They never affect the result.
EXPECTED_BUCKET_SIZE = 1024
MAX_BUCKET_KEYS = 256
SLICE_SIZES = (1024, 65536)
FINGERPRINTS_PER_BATCH = 2**16


def fingerprint(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return each row's ``doc_id``, ``ROW_KEY`` and 64-bit SimHash ``fingerprint`` as a signed long.

    Text is split into words on ASCII whitespace, and A-Z is lowercased. A bit is set if it is set in more than half of
    the XXH64 hashes of the text's shingles, including duplicates. A text with fewer than ``shingle_words`` words is a
    single shingle. Null texts and texts without words have a fingerprint of zero.
    """

    def add_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", SHINGLING_BYTES):
            fingerprints = _majority_bits(*_hash_shingles(batch["text"], shingle_words))
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(fingerprints)
            )

    keyed_docs = docs.select(long_id(), *row_key(), or_empty("text"))
    return map_text_batches(
        keyed_docs,
        add_fingerprints,
        "doc_id long, id_key long, content_key long, fingerprint long",
    )


def find_near_duplicate_components(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Assign :func:`fingerprint` rows to connected components, linking fingerprints at most ``radius`` bits apart.

    ``component_id`` is the component's minimum ``doc_id``, or null if all its ids are null; ``component_key`` is unique
    per component even then. Texts without words are linked like any other. Duplicate rows are preserved, empty input
    returns no rows, and other columns are ignored.
    """
    fingerprints = write_scratch(fingerprint(docs, shingle_words)).rows
    distinct_df = fingerprints.groupBy("fingerprint").agg(
        F.min("id_key").alias("first_id"), F.count("*").alias("copies")
    )
    distinct_df, count = write_scratch(distinct_df)
    linked = connected_components(find_spanning_edges(distinct_df, count, radius))
    linked = linked.select("node.fingerprint", "component")
    duplicates = distinct_df.filter("copies > 1").select(
        "fingerprint", F.struct("first_id", "fingerprint").alias("component")
    )
    components = (
        linked.unionByName(duplicates)
        .groupBy("fingerprint")
        .agg(F.min("component").alias("component"))
    )
    return lookup_join(fingerprints, components, ["fingerprint"], "left").select(
        *fingerprints.columns,
        F.nullif(F.coalesce("component.first_id", "id_key"), F.lit(MAX_ID)).alias(
            "component_id"
        ),
        F.coalesce("component.fingerprint", "fingerprint").alias("component_key"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep one row, with all its columns, per component from :func:`find_near_duplicate_components`.

    The row with the lowest ``doc_id`` is kept, with nulls sorted last. Ties are broken by a hash of the text, and rows
    that match on both are deduplicated.
    """
    members = find_near_duplicate_components(docs, shingle_words, radius)
    members = write_scratch(
        members.groupBy("component_key", *ROW_KEY).agg(F.count("*").alias("repeats"))
    ).rows
    min_key = F.min(F.struct(*ROW_KEY)).alias("winner")
    size = F.sum("repeats").alias("size")
    canonical_keys = (
        members.groupBy("component_key").agg(min_key, size).filter("size > 1")
    )
    duplicates = lookup_join(members, canonical_keys, ["component_key"], "inner")
    duplicates = duplicates.withColumn("wins", F.struct(*ROW_KEY) == F.col("winner"))
    dedup_lookup = Lookup.measure(
        duplicates.filter("NOT wins OR repeats > 1").select(*ROW_KEY, "wins")
    )
    flagged_docs = dedup_lookup.join(
        docs.select(*row_key(), F.struct("*").alias("row")), ROW_KEY, "left"
    )
    deduplicated = flagged_docs.filter("wins IS NULL")
    if not dedup_lookup.rows.filter("wins").isEmpty():
        deduplicated = deduplicated.unionByName(
            flagged_docs.filter("wins").dropDuplicates(list(ROW_KEY))
        )
    return deduplicated.select("row.*")


def find_spanning_edges(
    distinct_df: DataFrame, count: int, radius: int, slice_size: int | None = None
) -> DataFrame:
    """Return edges that connect all fingerprints within ``radius``, as pairs of ``(first_id, fingerprint)`` structs.

    ``distinct_df`` has ``count`` rows, one per fingerprint. ``slice_size`` defaults to the average number of rows per
    task, clamped to ``SLICE_SIZES``.
    """
    if not 0 <= radius < 64:
        raise ValueError(f"The radius must be from 0 to 63 bits, not {radius}.")
    slice_size = slice_size or int(
        np.clip(
            count // get_shuffle_parallelism(distinct_df.sparkSession), *SLICE_SIZES
        )
    )
    keys = [
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask))
        for mask in build_bucket_masks(count, radius)
    ]
    bucketed = distinct_df.select(
        "first_id", "fingerprint", F.explode(F.array(*keys)).alias("bucket")
    )
    skewed_buckets = (
        bucketed.groupBy("bucket")
        .agg(F.ceil(F.count("*") / slice_size).alias("slices"))
        .filter("slices > 1")
    )
    slice_count = F.coalesce("slices", F.lit(1))
    slice_id = F.pmod(F.xxhash64("fingerprint"), slice_count)
    tile = F.xxhash64(
        "bucket", F.least(slice_id, "other"), F.greatest(slice_id, "other")
    )
    tiled = (
        lookup_join(bucketed, skewed_buckets, ["bucket"], "left")
        .withColumn("other", F.explode(F.sequence(F.lit(0), slice_count - 1)))
        .select(tile.alias("tile"), F.struct("first_id", "fingerprint").alias("node"))
    )

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            fingerprints = batch["node"].field("fingerprint").to_numpy().view(np.uint64)
            roots = find_components_within_groups(
                fingerprints, batch["tile"].to_numpy(), radius
            )
            non_roots = np.flatnonzero(roots != np.arange(len(roots)))
            yield pa.record_batch(
                {
                    "node": batch["node"].take(non_roots),
                    "root": batch["node"].take(roots[non_roots]),
                }
            )

    node_type = "struct<first_id: long, fingerprint: long>"
    return (
        tiled.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(build_edges, f"node {node_type}, root {node_type}")
    )


def build_bucket_masks(count: int, radius: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within ``radius`` are equal under at least one mask.

    More blocks give longer keys but more of them. Uses the fewest that keep buckets small for random fingerprints.
    """
    n_blocks = radius + 1
    while (
        count > EXPECTED_BUCKET_SIZE * 2 ** (64 * (n_blocks - radius) / n_blocks)
        and n_blocks < 64
    ):
        if math.comb(n_blocks + 1, radius) > MAX_BUCKET_KEYS:
            break
        n_blocks += 1
    block_masks = [
        2**stop - 2**start
        for start, stop in pairwise(64 * i // n_blocks for i in range(n_blocks + 1))
    ]
    masks = [sum(subset) for subset in combinations(block_masks, n_blocks - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all shingle hashes and the shingle count of each text."""
    words, word_counts = split_lowercase_words(texts)
    word_bytes, word_offsets = unpack_binary_column(
        pc.binary_join_element_wise(words.cast(pa.string()), "", " ")
    )
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    shingle_starts = concat_ranges(lengths_to_offsets(word_counts)[:-1], shingle_counts)
    shingle_ends = shingle_starts + np.repeat(
        np.minimum(word_counts, shingle_words), shingle_counts
    )
    spans = map(
        slice,
        word_offsets[shingle_starts].tolist(),
        (word_offsets[shingle_ends] - 1).tolist(),
    )
    hashes = map(
        xxhash.xxh64_intdigest,
        map(word_bytes.tobytes().__getitem__, spans),
        repeat(HASH_SEED),
    )
    return np.fromiter(hashes, "<u8", len(shingle_starts)), shingle_counts


def _majority_bits(hashes: np.ndarray, shingle_counts: np.ndarray) -> np.ndarray:
    """Return the bitwise majority of each text's hashes. Per-byte histograms count the bits in 8 passes, not 64."""
    histogram_offsets = np.repeat(np.arange(len(shingle_counts)) * 256, shingle_counts)
    bit_counts = [
        np.bincount(
            histogram_offsets + byte, minlength=256 * len(shingle_counts)
        ).reshape(-1, 256)
        @ BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return np.packbits(
        2 * np.hstack(bit_counts) > shingle_counts[:, None], bitorder="little"
    ).view("<i8")


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by tile so that no tile is split across batches."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= FINGERPRINTS_PER_BATCH:
            combined = pa.concat_batches(buffer)
            last_tile_start = find_run_starts(combined["tile"].to_numpy())[-1]
            buffer = [combined.slice(last_tile_start)]
            yield combined.slice(0, last_tile_start)
    if buffer:
        yield pa.concat_batches(buffer)
