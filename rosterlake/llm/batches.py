"""Helpers for processing Arrow record batches within a Spark task."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

CHUNK_BYTES = 4 * 1024**2

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 * 1024**2

Batches = Iterator[pa.RecordBatch]


def map_text_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Apply ``mapInArrow`` to rows that contain full document text.

    Each batch is held in several off-heap buffers at once. To limit memory use, this sets the session's batch size
    to one eighth of Spark's default unless it is already configured.
    """
    conf = df.sparkSession.conf
    conf.set(BATCH_BYTES_SETTING, conf.get(BATCH_BYTES_SETTING, str(BATCH_BYTES)))
    return df.mapInArrow(func, schema)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``chunk_bytes`` of ``column`` to bound task memory."""
    for batch in batches:
        for start, stop in split_by_weight(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), chunk_bytes
        ):
            yield batch.slice(start, stop - start)
        pa.default_memory_pool().release_unused()


def split_by_weight(
    weights: np.ndarray, target_weight: int
) -> Iterator[tuple[int, int]]:
    """Return consecutive non-empty index ranges, each weighing at most ``target_weight`` plus its last item."""
    return pairwise(
        [
            *find_run_starts(
                lengths_to_offsets(weights)[:-1] // target_weight
            ).tolist(),
            len(weights),
        ]
    )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1]][: len(values)])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``lengths``: each item's start offset, followed by the total length."""
    return np.r_[0, np.cumsum(lengths, dtype=np.int64)]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def unpack_binary_column(
    column: pa.Array, dtype: np.dtype | type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and row offsets of a string or binary column, which must not contain nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def pack_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from flat values and row offsets. Inverse of :func:`unpack_binary_column`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def split_lowercase_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase A-Z and split on ASCII whitespace. Return the flattened words and the word count per text."""
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = parts.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_word), np.diff(
        lengths_to_offsets(is_word)[parts.offsets.to_numpy()]
    )
