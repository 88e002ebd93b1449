"""Encode text as token ids using a tokenizer file from the ``tokenizers`` library.

A corpus consists mostly of repeated words, so texts are split into segments at boundaries the tokenizer would use
anyway, and each worker caches the token ids of the segments it has seen.
"""

import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from rosterlake.llm.batches import (
    lengths_to_offsets,
    pack_binary_column,
    unpack_binary_column,
)

ID_TYPE = np.dtype("<u4")

MAX_CACHE_BYTES = 32 * 1024**2
MAX_CHUNKS = 256
SEGMENTS_PER_CALL = 256

# Bytes that are whitespace or may be the lead byte of a UTF-8 whitespace character.
MAY_BE_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
IS_WORD_TERMINATOR = np.isin(np.arange(256), list(b".,\n"))

# If segmenting this text changes its token ids, the encoder falls back to encoding whole texts.
PROBE_TEXT = "It's a test.txt, of the 12,5 kinds.\nOne  more\n\n  line\u00a0  here.) e\u0301té \u0301x 'll 中 a,b "


class Encoder:
    """Encodes each text like ``Tokenizer.encode(text, add_special_tokens=False)`` and appends ``end_id``."""

    def __init__(self, definition: str, end_id: int):
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._known = pa.schema(
            {"segment": pa.binary(), "ids": pa.binary()}
        ).empty_table()
        probe = pa.array([PROBE_TEXT])
        supports_segmentation = np.array_equal(
            self._by_segments(probe)[0], self._whole(probe)[0]
        )
        self._encode = self._by_segments if supports_segmentation else self._whole

    @property
    def id_bits(self) -> int:
        """The bit width of the largest token id."""
        return max(self._end_id, *self._tokenizer.get_vocab().values()).bit_length()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        ids, offsets = self._encode(texts)
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
        )
        return ids, lengths_to_offsets(np.fromiter(map(len, encodings), np.int64))

    def _by_segments(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = unpack_binary_column(texts)
        split_offsets = _find_split_offsets(data, text_offsets)
        segments = pack_binary_column(data, split_offsets).dictionary_encode()
        ids, offsets = unpack_binary_column(
            self._recall(segments.dictionary).take(segments.indices), ID_TYPE
        )
        return ids, offsets[np.searchsorted(split_offsets, text_offsets)]

    def _recall(self, segments: pa.Array) -> pa.Array:
        """Look up the token ids of distinct segments in the cache, calling the tokenizer for cache misses."""
        if self._known["segment"].num_chunks > MAX_CHUNKS:
            self._known = self._known.combine_chunks()
        hit_indices = pc.index_in(self._known["segment"], segments)
        indices = [hit_indices.drop_null().to_numpy()]
        id_chunks = self._known["ids"].filter(hit_indices.is_valid()).chunks
        is_cache_miss = np.bincount(indices[0], minlength=len(segments)) == 0
        data, offsets = unpack_binary_column(segments)
        is_word = _is_space_before_word(data, offsets[:-1]) & (np.diff(offsets) > 1)
        for mask, can_concat in (
            (is_cache_miss & is_word, True),
            (is_cache_miss & ~is_word, False),
        ):
            indices.append(np.flatnonzero(mask))
            id_chunks.append(self._ask(segments.filter(mask), can_concat))
            if self._known.get_total_buffer_size() < MAX_CACHE_BYTES and mask.any():
                new_entries = pa.table(
                    {"segment": segments.filter(mask), "ids": id_chunks[-1]}
                )
                self._known = pa.concat_tables([self._known, new_entries])
        return pa.concat_arrays(id_chunks).take(np.argsort(np.concatenate(indices)))

    def _ask(self, segments: pa.Array, can_concat: bool) -> pa.Array:
        """Tokenise segments in batches. ``can_concat`` joins space-prefixed words into one string, which is faster."""
        texts = segments.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        ids = []
        counts = []
        for batch_start in range(0, len(texts), SEGMENTS_PER_CALL):
            batch = texts[batch_start : batch_start + SEGMENTS_PER_CALL]
            if can_concat:
                encoding = self._tokenizer.encode(
                    "".join(batch), add_special_tokens=False
                )
                starts = [start for start, _ in encoding.offsets]
                segment_indices = np.searchsorted(
                    np.cumsum(list(map(len, batch))), starts, side="right"
                )
            else:
                encoding = self._tokenizer.encode(
                    batch, is_pretokenized=True, add_special_tokens=False
                )
                segment_indices = encoding.word_ids
            ids += encoding.ids
            counts += np.bincount(segment_indices, minlength=len(batch)).tolist()
        return pack_binary_column(np.array(ids, ID_TYPE), lengths_to_offsets(counts))


def distribute_encoder(
    spark: SparkSession, path: str, end_id: int
) -> Callable[[], Encoder]:
    """Broadcast a tokenizer file so executors don't need access to ``path``. Its size is bounded by the vocabulary.

    Returns a function that tasks call to get their encoder.
    """
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        # A Python worker retains a broadcast value while its tasks use it, so they reuse the encoder and its cache.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"], end_id)
        return broadcast.value["encoder"]

    return get_encoder


def _find_split_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return split offsets: at text boundaries, before a word's leading space, and between a word and its terminator."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    spaces = np.flatnonzero(data == ord(" "))
    # Skip a space at the end of a text, since the following byte belongs to the next text.
    is_boundary[
        spaces[_is_space_before_word(data, spaces) & ~is_boundary[spaces + 1]]
    ] = True
    before_terminators = np.flatnonzero(IS_WORD_TERMINATOR[data[1:]])
    is_boundary[before_terminators[IS_LETTER[data[before_terminators]]] + 1] = True
    return np.flatnonzero(is_boundary)


def _is_space_before_word(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return whether each position holds a space followed by a byte that cannot start a whitespace character."""
    return (data[positions] == ord(" ")) & ~MAY_BE_SPACE[
        data.take(positions + 1, mode="clip")
    ]
