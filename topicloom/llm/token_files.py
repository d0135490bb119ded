"""Read and write binary token files for training, with Elias-Fano encoded document boundaries.

The output folder contains ``manifest``, a Parquet table with one row per shard, and three files
per shard:

- ``shards/<name>.ids``: the concatenated token ids of its documents, as little-endian unsigned
  integers of ``id_bytes`` bytes. The file can be memory-mapped directly.
- ``shards/<name>.ef``: the start offset of each document, followed by the end offset of the last.
- ``shards/<name>.docs``: the ``doc_id`` of each document, as delta-encoded Parquet.

Each task attempt generates unique shard names, and Spark commits only the manifest rows of the
successful attempt. Orphaned files from a lost executor are therefore never read.
"""

import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicloom.llm.batches import (
    slice_by_size,
    lengths_to_offsets,
    pack_ids,
    split_text_batches,
)
from topicloom.llm.elias_fano import EliasFano
from topicloom.llm.expressions import text_hash, text_or_empty
from topicloom.llm.pretokens import LibraryEncoder, Pretokenizer
from topicloom.runtime import materialize, write_table
from topicloom.sources import files

_IDS_PER_BATCH = 2**21


def write_token_files(
    docs: DataFrame,
    tokenizer: str,
    folder: str,
    end_id: int = 0,
    shard_ids: int = 2**24,
) -> DataFrame:
    """Tokenize each row's full ``text`` and write the ids to a new folder in ``doc_id`` order.

    Texts are encoded by the tokenizers library using the ``tokenizer`` file, and ``end_id`` is
    appended to each. Documents are range-partitioned by id, and each task starts a new shard once
    the current one reaches ``shard_ids`` tokens. Returns the manifest: ``name``, ``id_bytes``,
    ``n_docs``, ``n_ids`` and ``start``, the total number of tokens in all preceding shards.

    Every row is written, including duplicates. Null ids sort first, and ties are broken by text
    hash. Null and empty texts are written as just ``end_id``. Empty input produces no shards.
    """
    spark = docs.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(f"{folder} already exists")
    if not 0 <= end_id < 2**31:
        raise ValueError(f"{end_id} is not a token id")
    pretokenizer = Pretokenizer(tokenizer)
    encoder = LibraryEncoder(tokenizer)
    id_dtype = np.dtype("<u2" if max(encoder.largest_id, end_id) < 2**16 else "<u4")
    files.make_dirs(spark, f"{folder}/shards")
    shards_dir = files.qualify_path(spark, f"{folder}/shards")

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        pre_tokens = pretokenizer.split(batch["text"])
        ids = pre_tokens.expand(encoder.encode(pre_tokens.distinct))
        offsets = ids.offsets.to_numpy()
        terminated_ids = np.insert(ids.values.to_numpy(), offsets[1:], end_id).astype(
            id_dtype
        )
        id_lists = pa.ListArray.from_arrays(
            offsets + np.arange(len(offsets)), terminated_ids
        )
        return pa.record_batch({"doc_id": batch["doc_id"], "ids": id_lists})

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_written = 0
        for shard in _group_into_shards(
            map(encode_batch, split_text_batches(batches)), shard_ids
        ):
            name = uuid.uuid4().hex
            n_ids = _write_shard(shard, f"{shards_dir}/{name}")
            entry = {"name": name, "id_bytes": id_dtype.itemsize, "n_docs": len(shard)}
            yield pa.RecordBatch.from_pylist(
                [entry | {"n_ids": n_ids, "offset": ids_written}]
            )
            ids_written += n_ids

    sort_keys = F.col("doc_id"), text_hash()
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty())
    entries = texts.orderBy(*sort_keys).mapInArrow(
        write_partition,
        "name string, id_bytes long, n_docs long, n_ids long, offset long",
    )
    entries = materialize(
        entries.withColumn("task", F.spark_partition_id()), "token-shards"
    )
    return write_table(_add_global_offsets(entries), f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids``.

    ``ids`` includes the end id. It is an array or, if ``packed`` is true, a binary value of
    little-endian unsigned 32-bit integers.
    """
    shards_dir = files.qualify_path(spark, f"{folder}/shards")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            shard = TokenShard(f"{shards_dir}/{entry['name']}", entry["id_bytes"])
            doc_ids = shard.doc_ids()
            doc_lengths = np.diff(shard.boundaries.values(0, len(doc_ids) + 1))
            for doc_slice in slice_by_size(doc_lengths, _IDS_PER_BATCH):
                ids, offsets = shard.read(doc_slice.start, doc_slice.stop)
                batch_offsets = offsets - offsets[0]
                id_lists = pa.ListArray.from_arrays(batch_offsets, ids.astype(np.int32))
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[doc_slice],
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": doc_lengths[doc_slice],
                        "ids": pack_ids(ids, batch_offsets) if packed else id_lists,
                    }
                )

    manifest = spark.read.parquet(f"{folder}/manifest")
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    num_partitions = max(spark.sparkContext.defaultParallelism, manifest.count() // 8)
    return manifest.repartition(num_partitions).mapInArrow(read_partition, schema)


class TokenShard:
    """Random-access reader for a shard's documents, given its path without a file extension."""

    def __init__(self, path: str, id_bytes: int) -> None:
        self._system, self._path = _resolve_filesystem(path)
        self._id_bytes = id_bytes
        with self._system.open_input_file(f"{self._path}.ef") as input_file:
            self.boundaries = EliasFano.from_bytes(input_file.read())

    def doc_ids(self) -> pa.Array:
        """Return the ``doc_id`` of each document, in storage order."""
        with self._system.open_input_file(f"{self._path}.docs") as input_file:
            return (
                pq.ParquetFile(input_file)
                .read(use_threads=False)["doc_id"]
                .combine_chunks()
            )

    def read(self, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of the documents in ``[start, stop)`` and their shard offsets."""
        offsets = self.boundaries.values(start, stop + 1)
        start_byte, end_byte = (
            int(offset) * self._id_bytes for offset in offsets[[0, -1]]
        )
        with self._system.open_input_file(f"{self._path}.ids") as input_file:
            if input_file.size() < end_byte:
                raise OSError(f"{self._path}.ids is cut short")
            return (
                np.frombuffer(
                    input_file.read_at(end_byte - start_byte, start_byte),
                    f"<u{self._id_bytes}",
                ),
                offsets,
            )


def _group_into_shards(
    encoded_batches: Iterator[pa.RecordBatch], shard_ids: int
) -> Iterator[pa.Table]:
    """Group whole documents into shards, closing each once it has at least ``shard_ids`` tokens."""
    chunks, remaining_capacity = [], shard_ids
    for batch in encoded_batches:
        while len(batch):
            end_offsets = np.cumsum(batch["ids"].value_lengths().to_numpy())
            n_docs = min(
                len(batch), np.searchsorted(end_offsets, remaining_capacity) + 1
            )
            chunks.append(batch[:n_docs])
            batch = batch[n_docs:]
            remaining_capacity = remaining_capacity - end_offsets[n_docs - 1]
            if remaining_capacity <= 0:
                yield pa.Table.from_batches(chunks)
                chunks, remaining_capacity = [], shard_ids
    if chunks:
        yield pa.Table.from_batches(chunks)


def _write_shard(shard: pa.Table, uri: str) -> int:
    """Write a shard's three files and return its token count."""
    filesystem, path = _resolve_filesystem(uri)
    chunks = shard["ids"].chunks
    offsets = lengths_to_offsets(
        np.concatenate([chunk.value_lengths().to_numpy() for chunk in chunks])
    )
    with filesystem.open_output_stream(f"{path}.ids") as output:
        for chunk in chunks:
            output.write(chunk.flatten().to_numpy().tobytes())
    with filesystem.open_output_stream(f"{path}.ef") as output:
        output.write(EliasFano.encode(offsets).to_bytes())
    with filesystem.open_output_stream(f"{path}.docs") as output:
        doc_ids = shard.select(["doc_id"])
        pq.write_table(
            doc_ids, output, use_dictionary=False, column_encoding="DELTA_BINARY_PACKED"
        )
    return int(offsets[-1])


def _add_global_offsets(entries: DataFrame) -> DataFrame:
    """Convert each shard's task-local offset into a global start offset."""
    # The unpartitioned window is safe: it has one row per task, regardless of corpus size.
    preceding_tasks = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = entries.groupBy("task").agg(F.sum("n_ids").alias("size"))
    tasks = tasks.select(
        "task", F.coalesce(F.sum("size").over(preceding_tasks), F.lit(0)).alias("base")
    )
    start = (F.col("base") + F.col("offset")).alias("start")
    return entries.join(tasks, "task").select(
        "name", "id_bytes", "n_docs", "n_ids", start
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and path."""
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
