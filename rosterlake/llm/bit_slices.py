"""Bit-sliced search for 64-bit fingerprints within a Hamming radius, with 64 comparisons per machine word.

A block stores 64 fingerprints as bit planes: word ``b`` holds bit ``b`` of each. A single XOR compares one query bit
against the whole block. The 64 distance counters are also bit-sliced, one word per counter bit, and are updated by
carry-save addition. A block is pruned once all of its distances exceed the radius.
"""

from collections.abc import Iterator

import numpy as np

from rosterlake.llm.batches import split_by_weight, concat_ranges, find_run_starts

LANES = 64
ALL_LANES_MASK = np.uint64(2**LANES - 1)
LOWER_LANE_MASKS = np.array([2**lane - 1 for lane in range(LANES + 1)], np.uint64)

PLANES_BETWEEN_CHECKS = 8
BLOCKS_PER_BATCH = 2**14


def find_components_within_groups(
    fingerprints: np.ndarray, groups: np.ndarray, radius: int
) -> np.ndarray:
    """Label each fingerprint with the lowest index in its connected component, within its run of equal ``groups``.

    Edges are merged incrementally, so the full pair list of a large near-duplicate cluster is never materialized.
    """
    roots = np.arange(len(fingerprints))
    for left, right in find_pairs_within_radius(fingerprints, groups, radius):
        _union_pairs(roots, left, right)
    return roots


def find_pairs_within_radius(
    fingerprints: np.ndarray, groups: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs in the same run of ``groups`` with Hamming distance at most ``radius``."""
    count = len(fingerprints)
    planes = _to_bit_planes(fingerprints)
    group_offsets = np.r_[find_run_starts(groups), count]
    starts = np.arange(1, count + 1)
    stops = np.repeat(group_offsets[1:], np.diff(group_offsets))
    block_counts = np.where(starts < stops, -(-stops // LANES) - starts // LANES, 0)
    for batch_start, batch_stop in split_by_weight(block_counts, BLOCKS_PER_BATCH):
        query_ids = np.repeat(
            np.arange(batch_start, batch_stop), block_counts[batch_start:batch_stop]
        )
        block_ids = concat_ranges(
            starts[batch_start:batch_stop] // LANES,
            block_counts[batch_start:batch_stop],
        )
        before_start_mask, before_stop_mask = (
            LOWER_LANE_MASKS[np.clip(bound[query_ids] - block_ids * LANES, 0, LANES)]
            for bound in (starts, stops)
        )
        match_indices, match_masks = _compare_blocks(
            planes,
            fingerprints[query_ids],
            block_ids,
            before_start_mask | ~before_stop_mask,
            radius,
        )
        mask_indices, lanes = np.nonzero(_unpack_bits(match_masks))
        yield query_ids[match_indices[mask_indices]], block_ids[
            match_indices[mask_indices]
        ] * LANES + lanes


def _compare_blocks(
    planes: np.ndarray,
    queries: np.ndarray,
    block_ids: np.ndarray,
    excluded_lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query to its block, ignoring ``excluded_lanes``. Return matching query indices and lane masks."""
    # Bias the counters so that they overflow as soon as the distance exceeds the radius.
    counter_width = max(radius.bit_length(), 1)
    counter_bias = 2**counter_width - 1 - radius
    counter_bits = [
        np.full(len(queries), ALL_LANES_MASK * np.uint64(counter_bias >> i & 1))
        for i in range(counter_width)
    ]
    active_indices = np.arange(len(queries))
    for first_plane in range(0, len(planes), PLANES_BETWEEN_CHECKS):
        active_queries, active_blocks = (
            queries[active_indices],
            block_ids[active_indices],
        )
        for plane in range(first_plane, first_plane + PLANES_BETWEEN_CHECKS, 2):
            diff_a, diff_b = (
                planes[bit][active_blocks]
                ^ (active_queries >> bit & 1) * ALL_LANES_MASK
                for bit in (plane, plane + 1)
            )
            partial_sum = diff_a ^ diff_b
            counter_bits[0], carry = counter_bits[0] ^ partial_sum, (
                diff_a & diff_b
            ) | (counter_bits[0] & partial_sum)
            for i in range(1, counter_width):
                counter_bits[i], carry = (
                    counter_bits[i] ^ carry,
                    counter_bits[i] & carry,
                )
            excluded_lanes = excluded_lanes | carry
        candidates = np.flatnonzero(excluded_lanes != ALL_LANES_MASK)
        active_indices, excluded_lanes, counter_bits = (
            active_indices[candidates],
            excluded_lanes[candidates],
            [bits[candidates] for bits in counter_bits],
        )
    return active_indices, ~excluded_lanes


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes: row ``b`` packs bit ``b`` of each fingerprint, one word per block."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    return np.packbits(
        np.ascontiguousarray(_unpack_bits(padded).T), axis=1, bitorder="little"
    ).view("<u8")


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, LANES
    )


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run union-find in place: link higher roots to lower ones and compress paths until each pair shares a root."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed_roots := roots[roots], roots):
            roots[:] = compressed_roots
