"""Test segmented tokenization, the shard format and token store round trips."""

import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from rosterlake.llm.plane_files import PlaneLayout, ShardReader, ShardWriter
from rosterlake.llm.token_store import (
    read_manifest,
    read_token_store,
    write_token_store,
)
from rosterlake.llm.tokenizing import ID_TYPE, Encoder
from tests.llm.prose import generate_prose
from tests.scale import configured

FRAGMENTS = [
    *"aZé .,'\n\t\r1-\u00a0\u2003\u3000\u0301\x85\x1c\x7fΣİ中😀",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


def encode_texts(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


def serialize_shard(ids: np.ndarray, layout: PlaneLayout) -> bytes:
    sink = pa.BufferOutputStream()
    writer = ShardWriter(sink, layout, level=1)
    for doc_id, part in enumerate(np.array_split(ids, 3)):
        writer.add(pa.array([doc_id]), np.array([len(part)]), part)
    writer.finish()
    return sink.getvalue().to_pybytes()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_segmented_encoding_matches_full_text_encoding(tokenizer_dir, name):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / name))
    encoder = Encoder(tokenizer.to_str(), end_id=7)

    @settings(max_examples=400, deadline=None, database=None)
    @example(["ends in white space\n\n ", "and goes on"])
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
            min_size=1,
            max_size=5,
        )
    )
    def assert_encodings_match(texts):
        assert encode_texts(encoder, texts) == [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
        ]

    assert_encodings_match()


def test_incompatible_tokenizer_falls_back_to_full_text_encoding(tokenizer_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
    text = "one, two.\nthree"
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=True)
    assert encode_texts(Encoder(tokenizer.to_str(), end_id=0), [text]) == [
        [*tokenizer.encode(text).ids, 0]
    ]


@pytest.mark.parametrize(
    "layout", [PlaneLayout(64, 16, 8), PlaneLayout(50, 17, 1), PlaneLayout(1000, 32, 8)]
)
def test_shard_supports_arbitrary_range_reads(layout):
    ids = np.random.default_rng(1).integers(0, 2**layout.id_bits, 1000).astype(ID_TYPE)
    shard = ShardReader(pa.BufferReader(serialize_shard(ids, layout)))
    for start, stop in [
        (0, 1000),
        (0, 0),
        (63, 65),
        (64, 128),
        (999, 1000),
        (1000, 1000),
        (130, 777),
    ]:
        assert shard.read(start, stop).tolist() == ids[start:stop].tolist()
    with pytest.raises(IndexError):
        shard.read(0, 1001)


def test_corruption_is_detected_and_isolated_to_its_chunk():
    ids = np.arange(1000, dtype=ID_TYPE)
    content = bytearray(serialize_shard(ids, PlaneLayout(100, 16, 8)))
    content[40] ^= 1  # Flip one bit to simulate corruption.
    shard = ShardReader(pa.BufferReader(bytes(content)))
    assert shard.read(100, 1000).tolist() == ids[100:].tolist()
    with pytest.raises(zstandard.ZstdError):
        shard.read(0, 1)
    with pytest.raises(ValueError, match="cut off"):
        ShardReader(pa.BufferReader(bytes(content[:-1])))


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_store_round_trip_returns_all_rows_in_order(
    spark, documents, odd_rows, tokenizer_dir, tmp_path, plane_bits
):
    rng = random.Random(2)
    store_path = str(tmp_path / "a störe")
    tokenizer_path = str(tokenizer_dir / "word_bpe_49k.json")
    rows = odd_rows + [
        (doc_id, generate_prose(rng, 50)) for doc_id in rng.sample(range(500), 100)
    ]
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 5}):
        write_token_store(
            documents(rows),
            store_path,
            tokenizer_path,
            2,
            plane_bits=plane_bits,
            block_ids=256,
            shard_ids=500,
        )
    (tmp_path / "a störe" / "shards" / "left-by-a-lost-task.planes").write_bytes(
        b"half"
    )

    stored = sorted(
        read_token_store(spark, store_path).collect(), key=lambda row: row.start
    )
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = [
        (doc_id, (*tokenizer.encode(text or "", add_special_tokens=False).ids, 2))
        for doc_id, text in rows
    ]
    assert Counter(
        (row.doc_id, tuple(np.frombuffer(row.ids, ID_TYPE))) for row in stored
    ) == Counter(expected)
    assert [row.doc_id for row in stored] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in stored] == list(
        accumulate((row.n_tokens for row in stored[:-1]), initial=0)
    )
    assert read_manifest(spark, store_path).count() > 8


def test_empty_store_is_readable_and_cannot_be_overwritten(
    spark, documents, tokenizer_dir, tmp_path
):
    store_path = str(tmp_path / "store")
    tokenizer_path = str(tokenizer_dir / "word_bpe_49k.json")
    with pytest.raises(FileNotFoundError):
        read_token_store(spark, store_path)
    write_token_store(documents([]), store_path, tokenizer_path, 2)
    assert read_token_store(spark, store_path).collect() == []
    with pytest.raises(FileExistsError):
        write_token_store(documents([(1, "text")]), store_path, tokenizer_path, 2)
