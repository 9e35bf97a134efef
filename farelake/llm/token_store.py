"""Compact binary storage for token ids, with random access for training.

A store is a folder with ``shards/*.bin`` and the Parquet index table ``documents``, which locates each document's ids.
A shard holds the ids of a range of documents, split into fixed-size chunks; only the last chunk may be shorter.
Each chunk is transposed into bit or byte planes, least significant first. Each plane is compressed as one zstandard
frame with a checksum. The high-order planes have low entropy and compress to almost nothing.

Shard file layout, with all numbers as little-endian unsigned 64-bit integers:

1. the frames, ordered by chunk and then by plane;
2. the chunk index: the file offset of every frame, plus the end offset of the last frame;
3. the footer: the number of ids, the ids per chunk, the bits per plane, and the eight bytes of :data:`MAGIC`.
"""

import struct
import uuid
from collections.abc import Iterator
from contextlib import closing
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.arrays import run_start_mask
from farelake.llm.frames import get_num_tasks, text_or_empty
from farelake.llm.shipping import ship_library
from farelake.llm.tokenization import ID_TYPE, Encoder
from farelake.operators.joins import broadcast_if_small
from farelake.operators.numbering import exclusive_running_sum
from farelake.sources.files import Folder
from farelake.workspace import materialize_to_parquet

MAGIC = b"IDPLANE1"
_FOOTER_FORMAT = "<QQQ8s"
_ID_BITS = 8 * ID_TYPE.itemsize
_IDS_PER_READ_TASK = 16 << 20
_IDS_PER_BATCH = 1 << 20


def write_token_store(
    documents: DataFrame,
    location: str,
    tokenizer_file: str,
    eos_id: int,
    *,
    key: str = "doc_id",
    text: str = "text",
    plane_bits: int = 8,
    chunk_ids: int = 1 << 16,
    shard_text_bytes: int = 64 << 20,
) -> None:
    """Tokenize the documents, append ``eos_id`` to each, and write the ids in ascending order of ``key``.

    ``plane_bits`` is 8 for byte planes or 1 for bit planes. ``location`` must not already contain a store, and must be
    accessible to both Spark and Arrow. Null keys sort first. Rows with duplicate keys are all stored, ordered by a hash
    of their text. A null or empty text is stored as just the EOS id.

    Each task attempt writes its own file. The ``documents`` table is written last and references only the files of
    successful attempts, so a lost executor can leave an orphan file but cannot corrupt the store.
    """
    if plane_bits not in (1, 8):
        raise ValueError("planes are 1 or 8 bits wide")
    spark = documents.sparkSession
    folder = Folder(spark, location)
    if folder.exists("documents"):
        raise FileExistsError(f"{location} already holds a token store")
    shard_folder = f"{folder.uri().rstrip('/')}/shards"
    encoder = Encoder.from_file(tokenizer_file)
    ship_library(spark)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        name = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.bin"
        with closing(ShardWriter(shard_folder, name, chunk_ids, plane_bits)) as writer:
            for rows, ids, offsets in encoder.encode_rows(
                chain([first_batch], batches), "text", eos_id
            ):
                index_columns = {
                    "key": rows["key"],
                    "n_tokens": np.diff(offsets),
                    "offset": writer.n_ids + offsets[:-1],
                }
                writer.append(ids)
                yield pa.record_batch(
                    index_columns | {"shard": pa.repeat(name, len(rows))}
                )

    texts = documents.select(
        F.col(key).alias("key"),
        text_or_empty(text).alias("text"),
        F.xxhash64(text).alias("tie"),
    )
    total_bytes = texts.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    num_shards = get_num_tasks(total_bytes, shard_text_bytes)
    sorted_texts = texts.repartitionByRange(
        num_shards, "key", "tie"
    ).sortWithinPartitions("key", "tie")
    key_type = texts.schema["key"].dataType.simpleString()
    local_index = materialize_to_parquet(
        sorted_texts.mapInArrow(
            write_shard, f"key {key_type}, n_tokens long, offset long, shard string"
        )
    )

    shard_sizes = local_index.groupBy("shard").agg(F.sum("n_tokens").alias("n_ids"))
    shard_starts = materialize_to_parquet(
        shard_sizes.select(
            "shard", exclusive_running_sum("n_ids", [], ["shard"]).alias("before")
        )
    )
    global_index = local_index.join(
        broadcast_if_small(shard_starts), "shard"
    ).withColumn("start", F.expr("before + `offset`"))
    index = global_index.select(
        F.col("key").alias(key), "start", "n_tokens", "shard", "offset"
    )
    index.write.parquet(f"{folder.path}/documents")


def read_token_store(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's key, ``start`` (its global token offset), ``n_tokens`` and decoded ``ids``."""
    ship_library(spark)
    folder = Folder(spark, location)
    shard_folder = f"{folder.uri().rstrip('/')}/shards"
    index = spark.read.parquet(f"{folder.path}/documents")

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, shard_batches in groupby(
            chain.from_iterable(map(_split_index_batch, batches)),
            lambda batch: batch["shard"][0].as_py(),
        ):
            with closing(ShardReader(shard_folder, name)) as reader:
                for batch in shard_batches:
                    spans = zip(
                        batch["offset"].to_pylist(), batch["n_tokens"].to_pylist()
                    )
                    ids = pa.array(
                        [reader.read(*span).tobytes() for span in spans], pa.binary()
                    )
                    yield batch.drop_columns(["shard", "offset"]).append_column(
                        "ids", ids
                    )

    num_tasks = get_num_tasks(
        index.agg(F.sum("n_tokens")).first()[0] or 0, _IDS_PER_READ_TASK
    )
    schema = (
        index.drop("shard", "offset")
        .withColumn("ids", F.lit(None).cast("binary"))
        .schema
    )
    return (
        index.repartitionByRange(num_tasks, "start")
        .sortWithinPartitions("start")
        .mapInArrow(decode_batches, schema)
    )


def _split_index_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split index rows into batches that each cover a single shard and a bounded number of ids."""
    shards = batch["shard"].dictionary_encode().indices.to_numpy()
    starts = np.flatnonzero(
        run_start_mask(shards)
        | run_start_mask(batch["start"].to_numpy() // _IDS_PER_BATCH)
    ).tolist()
    return (batch[start:end] for start, end in zip(starts, [*starts[1:], len(batch)]))


def to_planes(ids: np.ndarray, plane_bits: int) -> np.ndarray:
    """Transpose ids into byte or bit planes, one row of bytes per plane, least significant first."""
    byte_planes = np.ascontiguousarray(
        ids.view(np.uint8).reshape(-1, ID_TYPE.itemsize).T
    )
    if plane_bits == 8:
        return byte_planes
    return np.packbits(
        np.unpackbits(byte_planes, axis=0, bitorder="little"), axis=1, bitorder="little"
    )


def from_planes(planes: np.ndarray, plane_bits: int, count: int) -> np.ndarray:
    """Reconstruct ``count`` ids from the output of :func:`to_planes`."""
    if plane_bits == 1:
        planes = np.packbits(
            np.unpackbits(planes, axis=1, count=count, bitorder="little"),
            axis=0,
            bitorder="little",
        )
    return np.ascontiguousarray(np.stack(planes, axis=1)).view(ID_TYPE).ravel()


def _file_system(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path. Local URIs are passed as plain paths, as Hadoop does not escape them."""
    return FileSystem.from_uri(uri.removeprefix("file:").replace("s3a://", "s3://", 1))


class ShardWriter:
    """Streams ids into a new shard file, buffering less than one chunk."""

    def __init__(self, folder: str, name: str, chunk_ids: int, plane_bits: int):
        file_system, path = _file_system(folder)
        file_system.create_dir(path)
        self._file = file_system.open_output_stream(f"{path}/{name}")
        self._chunk_ids = chunk_ids
        self._plane_bits = plane_bits
        self._compressor = zstandard.ZstdCompressor(level=3, write_checksum=True)
        self._waiting = np.zeros(0, ID_TYPE)
        self._frame_offsets = [0]
        self.n_ids = 0

    def append(self, ids: np.ndarray) -> None:
        self.n_ids += len(ids)
        while len(ids) >= (free_slots := self._chunk_ids - len(self._waiting)):
            self._write_chunk(np.concatenate([self._waiting, ids[:free_slots]]))
            self._waiting, ids = self._waiting[:0], ids[free_slots:]
        self._waiting = np.concatenate([self._waiting, ids])

    def _write_chunk(self, ids: np.ndarray) -> None:
        for plane in to_planes(ids, self._plane_bits):
            frame = self._compressor.compress(plane.tobytes())
            self._file.write(frame)
            self._frame_offsets.append(self._frame_offsets[-1] + len(frame))

    def close(self) -> None:
        if len(self._waiting):
            self._write_chunk(self._waiting)
        self._file.write(np.array(self._frame_offsets, "<u8").tobytes())
        self._file.write(
            struct.pack(
                _FOOTER_FORMAT, self.n_ids, self._chunk_ids, self._plane_bits, MAGIC
            )
        )
        self._file.close()


class ShardReader:
    """Reads any range of ids from a shard file, decoding only the overlapping chunks. Does not require Spark."""

    def __init__(self, folder: str, name: str):
        file_system, path = _file_system(folder)
        self._file = file_system.open_input_file(f"{path}/{name}")
        footer_size = struct.calcsize(_FOOTER_FORMAT)
        footer_start = max(self._file.size() - footer_size, 0)
        footer = self._file.read_at(footer_size, footer_start)
        if not footer.endswith(MAGIC):
            raise ValueError(f"{name} is not a complete shard file")
        self.n_ids, self._chunk_ids, self._plane_bits, _ = struct.unpack(
            _FOOTER_FORMAT, footer
        )
        self._planes = _ID_BITS // self._plane_bits
        index_size = 8 * (-(-self.n_ids // self._chunk_ids) * self._planes + 1)
        self._frame_offsets = np.frombuffer(
            self._file.read_at(index_size, footer_start - index_size), "<u8"
        ).tolist()
        self._decompressor = zstandard.ZstdDecompressor()
        self._latest = (None, None)

    def read(self, offset: int, count: int) -> np.ndarray:
        if offset < 0 or offset + count > self.n_ids:
            raise IndexError(f"the shard holds {self.n_ids} ids")
        parts = [np.zeros(0, ID_TYPE)]
        while count > 0:
            chunk_index, chunk_offset = divmod(offset, self._chunk_ids)
            parts.append(self._chunk(chunk_index)[chunk_offset : chunk_offset + count])
            offset = offset + len(parts[-1])
            count = count - len(parts[-1])
        return np.concatenate(parts)

    def _chunk(self, chunk_index: int) -> np.ndarray:
        if self._latest[0] != chunk_index:
            base, *ends = self._frame_offsets[
                chunk_index * self._planes : (chunk_index + 1) * self._planes + 1
            ]
            compressed = self._file.read_at(ends[-1] - base, base)
            frames = (
                compressed[start - base : end - base]
                for start, end in zip([base, *ends], ends)
            )
            planes = np.stack(
                [
                    np.frombuffer(self._decompressor.decompress(frame), np.uint8)
                    for frame in frames
                ]
            )
            count = min(self._chunk_ids, self.n_ids - chunk_index * self._chunk_ids)
            self._latest = (chunk_index, from_planes(planes, self._plane_bits, count))
        return self._latest[1]

    def close(self) -> None:
        self._file.close()
