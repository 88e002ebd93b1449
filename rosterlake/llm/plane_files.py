"""Token shard file format: blocks of token ids, transposed into separately compressed bit or byte planes.

The high bits of token ids are mostly zero and the low bits are nearly random, so storing them separately gives each
plane its own entropy coding. All numbers are little-endian::

    chunks           one zstandard frame per plane for each block of ids, least significant plane first
    chunk index      uint64 start offset of every frame, plus the end offset of the last
    document table   Arrow IPC stream of doc_id and n_tokens, in the same order as the ids
    footer           see FOOTER_FORMAT
"""

import struct
from dataclasses import astuple, dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from rosterlake.llm.tokenizing import ID_TYPE

MAGIC = b"PLANES01"

# Token count, chunk index offset, document table offset, PlaneLayout fields, MAGIC.
FOOTER_FORMAT = "<QQQIBB8s"


@dataclass(frozen=True)
class PlaneLayout:
    """Block layout: ``block_ids`` ids of ``id_bits`` bits each, split into planes of ``plane_bits`` bits (1 or 8)."""

    block_ids: int
    id_bits: int
    plane_bits: int

    @property
    def plane_count(self) -> int:
        """The number of planes per block."""
        return -(-self.id_bits // self.plane_bits)

    def to_planes(self, ids: np.ndarray) -> list[bytes]:
        """Transpose a block of token ids into planes."""
        planes = [
            (ids >> plane_index * self.plane_bits).astype(np.uint8)
            for plane_index in range(self.plane_count)
        ]
        return [
            (plane if self.plane_bits == 8 else np.packbits(plane & 1)).tobytes()
            for plane in planes
        ]

    def from_planes(self, planes: list[bytes], count: int) -> np.ndarray:
        """Reconstruct a block of ``count`` token ids from its planes."""
        ids = np.zeros(count, ID_TYPE)
        for plane_index, plane in enumerate(planes):
            plane_bytes = np.frombuffer(plane, np.uint8)
            values = (
                plane_bytes
                if self.plane_bits == 8
                else np.unpackbits(plane_bytes, count=count)
            )
            ids |= values.astype(ID_TYPE) << plane_index * self.plane_bits
        return ids


class ShardWriter:
    """Streaming shard writer that buffers less than one block of token ids between calls."""

    def __init__(self, sink: pa.NativeFile, layout: PlaneLayout, level: int):
        self.id_count = 0
        self._sink, self._layout = sink, layout
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._pending = np.empty(0, ID_TYPE)
        self._frame_offsets = [0]
        self._documents: list[pa.RecordBatch] = []

    def add(self, doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray) -> None:
        """Append documents whose token ids are concatenated in ``ids``."""
        self._documents.append(
            pa.record_batch(
                {"doc_id": pa.concat_arrays([doc_ids]), "n_tokens": lengths}
            )
        )
        self.id_count += len(ids)
        self._pending = np.concatenate([self._pending, ids])
        while len(self._pending) >= self._layout.block_ids:
            self._write_block()

    def finish(self) -> pa.Table:
        """Flush the last block, write the indexes and footer, and return the document table."""
        if len(self._pending):
            self._write_block()
        documents = pa.Table.from_batches(self._documents).combine_chunks()
        index_offset = self._frame_offsets[-1]
        chunk_index = np.array(self._frame_offsets, "<u8").tobytes()
        self._sink.write(chunk_index)
        stream = pa.BufferOutputStream()
        with pa.ipc.new_stream(
            stream, documents.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
        ) as writer:
            writer.write_table(documents)
        self._sink.write(stream.getvalue())
        footer_fields = self.id_count, index_offset, index_offset + len(chunk_index)
        self._sink.write(
            struct.pack(FOOTER_FORMAT, *footer_fields, *astuple(self._layout), MAGIC)
        )
        return documents

    def _write_block(self) -> None:
        block, self._pending = np.split(self._pending, [self._layout.block_ids])
        for plane in self._layout.to_planes(block):
            self._frame_offsets.append(
                self._frame_offsets[-1]
                + self._sink.write(self._compressor.compress(plane))
            )


class ShardReader:
    """Random-access shard reader that decompresses only the chunks overlapping the requested range."""

    def __init__(self, source: pa.NativeFile):
        footer_offset = source.size() - struct.calcsize(FOOTER_FORMAT)
        footer = source.read_at(struct.calcsize(FOOTER_FORMAT), max(footer_offset, 0))
        if footer_offset < 0 or not footer.endswith(MAGIC):
            raise ValueError("The file is no token shard, or it is cut off.")
        self.id_count, index_offset, table_offset, *layout_fields, _ = struct.unpack(
            FOOTER_FORMAT, footer
        )
        self.layout = PlaneLayout(*layout_fields)
        self.documents = pa.ipc.open_stream(
            source.read_at(footer_offset - table_offset, table_offset)
        ).read_all()
        self._frame_offsets = np.frombuffer(
            source.read_at(table_offset - index_offset, index_offset), "<u8"
        ).tolist()
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids at shard-relative positions ``[start, stop)``."""
        if not 0 <= start <= stop <= self.id_count:
            raise IndexError(
                f"The shard has {self.id_count} ids, so it has no range from {start} to {stop}."
            )
        block_size = self.layout.block_ids
        blocks = [
            self._read_block(block_index)
            for block_index in range(start // block_size, -(-stop // block_size))
        ]
        return np.concatenate([np.empty(0, ID_TYPE), *blocks])[start % block_size :][
            : stop - start
        ]

    def _read_block(self, block_index: int) -> np.ndarray:
        block_size = self.layout.block_ids
        plane_count = self.layout.plane_count
        offsets = self._frame_offsets[
            block_index * plane_count : (block_index + 1) * plane_count + 1
        ]
        chunk = self._source.read_at(offsets[-1] - offsets[0], offsets[0])
        frames = (
            chunk[start - offsets[0] : stop - offsets[0]]
            for start, stop in pairwise(offsets)
        )
        planes = [self._decompressor.decompress(frame) for frame in frames]
        return self.layout.from_planes(
            planes, min(block_size, self.id_count - block_index * block_size)
        )
