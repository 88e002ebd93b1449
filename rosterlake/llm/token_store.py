"""Storage for a tokenised corpus as binary shard files, sorted by ascending ``doc_id``.

A store consists of a ``shards`` folder, in the :mod:`rosterlake.llm.plane_files` format, and a Parquet ``manifest``
with one row per shard. Each task attempt writes uniquely named shards, and Spark commits the manifest rows of only one
attempt per task. A failed or duplicate attempt can therefore leave orphan files, but never corrupts the store.
"""

import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterlake.llm.batches import (
    split_by_weight,
    map_text_batches,
    lengths_to_offsets,
    pack_binary_column,
    split_batches,
)
from rosterlake.llm.columns import long_id, or_empty
from rosterlake.llm.plane_files import PlaneLayout, ShardReader, ShardWriter
from rosterlake.llm.tokenizing import distribute_encoder
from rosterlake.session import get_shuffle_parallelism
from rosterlake.storage.folder import Folder

MANIFEST_SCHEMA = "file string, n_ids long, n_documents long, n_bytes long, min_doc_id long, max_doc_id long"

IDS_PER_READ = 2**21


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    *,
    plane_bits: int = 8,
    block_ids: int = 2**17,
    shard_ids: int = 2**26,
    compression_level: int = 1,
) -> None:
    """Tokenise each row's ``text``, append ``end_id``, and write the token ids to a new folder on shared storage.

    ``plane_bits`` is 8 for byte planes or 1 for bit planes, and ``compression_level`` is the Zstandard level. A shard
    rolls over soon after ``shard_ids`` tokens, always at a document boundary, so texts are never split or truncated.

    Null text is treated as empty and yields only ``end_id``. Null ``doc_id`` values sort first. Rows with the same
    ``doc_id`` are all written, ordered by text hash. Empty input creates a store with no shards. Other columns are
    ignored.
    """
    if plane_bits not in (1, 8) or block_ids < 1:
        raise ValueError(
            "Planes are 1 or 8 bits wide, and a block holds at least one id."
        )
    spark = docs.sparkSession
    folder = Folder(spark, path)
    if folder.holds("manifest"):
        raise FileExistsError(f"{path} already holds a token store.")
    shard_folder = (folder / "shards").uri()
    get_encoder = distribute_encoder(spark, tokenizer_path, end_id)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_iter = split_batches(batches, "text")
        for shard_index, first_batch in enumerate(batch_iter):
            file_name = f"{first_batch['range'][0].as_py():08}-{shard_index:06}-{uuid.uuid4().hex}.planes"
            with _open_output_stream(shard_folder, file_name) as sink:
                writer = ShardWriter(
                    sink,
                    PlaneLayout(block_ids, get_encoder().id_bits, plane_bits),
                    compression_level,
                )
                for batch in chain([first_batch], batch_iter):
                    ids, offsets = get_encoder().encode(batch["text"])
                    writer.add(batch["doc_id"], np.diff(offsets), ids)
                    if writer.id_count >= shard_ids:
                        break
                documents, file_size = writer.finish(), sink.tell()
            yield _build_manifest_row(file_name, documents, file_size)

    map_text_batches(
        _range_partition_by_id(docs), write_shards, MANIFEST_SCHEMA
    ).write.parquet((folder / "manifest").path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the manifest and add each shard's ``start`` offset, the total token count of all preceding shards."""
    if not (Folder(spark, path) / "manifest").holds("_SUCCESS"):
        raise FileNotFoundError(f"{path} holds no finished token store.")
    # This unpartitioned window runs in a single task, but only processes one row per shard.
    cumulative_window = Window.orderBy("file").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{path}/manifest")
    return manifest.withColumn(
        "start", F.sum("n_ids").over(cumulative_window) - F.col("n_ids")
    )


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read a store's documents as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. The read fails if a shard is corrupt or missing.
    """
    shard_folder = (Folder(spark, path) / "shards").uri()

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            file_system, folder = FileSystem.from_uri(shard_folder)
            with file_system.open_input_file(f"{folder}/{shard['file']}") as source:
                yield from _read_shard_documents(ShardReader(source), shard["start"])

    shards = (
        read_manifest(spark, path)
        .select("file", "start")
        .repartition(get_shuffle_parallelism(spark))
    )
    return shards.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def _range_partition_by_id(docs: DataFrame) -> DataFrame:
    """Sort rows into numbered range partitions.

    The input partition id is the last sort key, so duplicates of one row can be split across partitions.
    """
    sort_keys = ["doc_id", "text_hash", "origin"]
    df = docs.select(long_id(), or_empty("text"))
    df = df.withColumns(
        {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    return df.orderBy(*sort_keys).select(
        "doc_id", "text", F.spark_partition_id().alias("range")
    )


def _open_output_stream(folder_uri: str, file_name: str) -> pa.NativeFile:
    file_system, folder = FileSystem.from_uri(folder_uri)
    file_system.create_dir(folder)
    return file_system.open_output_stream(f"{folder}/{file_name}")


def _build_manifest_row(
    file_name: str, documents: pa.Table, file_size: int
) -> pa.RecordBatch:
    totals = {
        "n_ids": [pc.sum(documents["n_tokens"])],
        "n_documents": [len(documents)],
        "n_bytes": [file_size],
    }
    bounds = {
        f"{stat}_doc_id": pa.array([doc_id], pa.int64())
        for stat, doc_id in pc.min_max(documents["doc_id"]).items()
    }
    return pa.record_batch({"file": [file_name], **totals, **bounds})


def _read_shard_documents(
    reader: ShardReader, shard_start: int
) -> Iterator[pa.RecordBatch]:
    doc_ids = reader.documents["doc_id"].combine_chunks()
    lengths = reader.documents["n_tokens"].to_numpy()
    offsets = lengths_to_offsets(lengths)
    for start, stop in split_by_weight(lengths, IDS_PER_READ):
        ids = pack_binary_column(
            reader.read(offsets[start], offsets[stop]),
            offsets[start : stop + 1] - offsets[start],
        )
        columns = [
            doc_ids[start:stop],
            offsets[start:stop] + shard_start,
            lengths[start:stop],
            ids,
        ]
        yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
