"""Test best-fit decreasing and its lower bounds against brute force, and document packing end to end."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rosterlake.llm.bins import best_fit_decreasing, lower_bound
from rosterlake.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from rosterlake.llm.tokenizing import ID_TYPE
from tests.llm.prose import generate_prose


def reference_best_fit(sizes, capacity: int) -> list[int]:
    loads = []
    for size in sizes:
        if candidate_loads := [load for load in loads if load + size <= capacity]:
            loads[loads.index(max(candidate_loads))] += size
        else:
            loads.append(size)
    return loads


def validate_and_count_sequences(packed_pieces: list, capacity: int) -> int:
    """Return the sequence count after validating contiguity, capacity, and per-partition bin counts and bounds."""
    sequences = defaultdict(list)
    partitions = defaultdict(list)
    for piece in sorted(packed_pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
        partitions[piece.partition].append(piece)
    for pieces in sequences.values():
        *offsets, total = accumulate((piece.length for piece in pieces), initial=0)
        assert [piece.offset for piece in pieces] == offsets and total <= capacity
    for pieces in partitions.values():
        n_bins = len({piece.sequence_id for piece in pieces})
        sizes = np.array([piece.length for piece in pieces])
        assert {(p.partition_bins, p.partition_bound) for p in pieces} == {
            (n_bins, lower_bound(sizes, capacity))
        }
    return len(sequences)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=60))
def test_best_fit_decreasing_matches_linear_search(sizes):
    loads = np.bincount(best_fit_decreasing(np.array(sizes), 30), sizes)
    assert sorted(loads) == sorted(reference_best_fit(sorted(sizes, reverse=True), 30))


@settings(deadline=None, database=None, max_examples=300)
@given(st.integers(1, 25), st.data())
def test_lower_bound_is_between_volume_bound_and_optimum(capacity, data):
    sizes = data.draw(st.lists(st.integers(1, capacity), min_size=1, max_size=6))
    optimum = min(
        len(reference_best_fit(order, capacity)) for order in set(permutations(sizes))
    )
    assert sum(sizes) / capacity <= lower_bound(np.array(sizes), capacity) <= optimum


@pytest.mark.parametrize(
    ("sizes", "bins"), [([51] * 10, 10), ([34] * 10, 5), ([70] * 4 + [35] * 4, 6)]
)
def test_lower_bound_is_tighter_than_volume_bound(sizes, bins):
    assert lower_bound(np.array(sizes), 100) == bins


def test_exchanges_reduce_sequence_count_and_preserve_optimal_partitions(frame):
    rng = random.Random(3)
    pieces_df = frame(
        "doc_id long, length long",
        *((doc_id, rng.randint(15, 70)) for doc_id in range(3000)),
    )
    baseline, exchanged = (
        pack_pieces(pieces_df, 100, partition_size=50, exchanges=n).collect()
        for n in (0, 3)
    )
    assert validate_and_count_sequences(exchanged, 100) < validate_and_count_sequences(
        baseline, 100
    )
    assert sorted(piece.doc_id for piece in exchanged) == list(range(3000))
    optimally_packed = {
        piece for piece in baseline if piece.partition_bins == piece.partition_bound
    }
    assert optimally_packed and optimally_packed <= set(exchanged)


def test_sequences_contain_exactly_the_input_token_ids(
    documents, odd_rows, tokenizer_dir
):
    rng = random.Random(4)
    tokenizer_path = str(tokenizer_dir / "byte_bpe_50k.json")
    rows = odd_rows + [(count, " a" * count) for count in (126, 127, 128, 255)]
    rows += [(doc_id, generate_prose(rng, rng.randint(1, 80))) for doc_id in range(100)]
    packed_df = pack_pieces(
        tokenize_and_split(documents(rows), tokenizer_path, 128, end_id=0),
        128,
        partition_size=200,
    )
    packed_pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }

    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, stop in enumerate(reversed(range(len(ids), 0, -128))):
            start = max(stop - 128, 0)
            expected[doc_id, piece_index, start, tuple(ids[start:stop])] += 1
    assert validate_and_count_sequences(packed_pieces, 128) == len(sequences)
    assert expected == Counter(
        (
            p.doc_id,
            p.piece,
            p.start,
            tuple(
                np.frombuffer(sequences[p.sequence_id], ID_TYPE)[p.offset :][: p.length]
            ),
        )
        for p in packed_pieces
    )


def test_empty_input_yields_no_pieces(documents, tokenizer_dir):
    pieces_df = tokenize_and_split(
        documents([]), str(tokenizer_dir / "byte_bpe_50k.json"), 128, end_id=0
    )
    assert pack_pieces(pieces_df, 128).collect() == []


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(frame, length):
    with pytest.raises(Exception, match="length from 1 to 10"):
        pack_pieces(frame("length long", (length,)), 10).collect()
