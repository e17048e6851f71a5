"""A corpus as flat files of token ids that training jobs map into memory.

``write_token_files`` writes, for each shard ``00000``, ``00001``, ...:

* ``00000.tokens``: the ids of its documents, one after the other, as unsigned little-endian integers of 16 bits, or
  of 32 where the vocabulary needs them;
* ``00000.offsets``: 64-bit unsigned integers, where each document starts in the shard and where the last one ends;
* ``00000.documents``: the documents' 64-bit ids; a missing id is the smallest integer.

Documents ascend by id within and across shards. ``manifest`` is a Parquet table of the shards with each one's base, the
number of tokens in all shards before it, so that ``base + offset`` is a document's place in the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .storage import bound_batches
from .tokenizing import encoded_batches, word_tokenizer

NO_ID = np.iinfo(np.int64).min

_SHARD = "shard int, documents long, tokens long, width int"
_DOCUMENT = "doc_id long, start long, n_tokens long, ids binary"


def write_token_files(docs: DataFrame, definition: str, end_id: int, out_dir: str) -> DataFrame:
    """Encode the column ``text`` of ``docs`` (``doc_id``, ``text``) and write it to ``out_dir``; returns the manifest.

    ``definition`` is the content of a tokenizer's JSON file. Every document ends with ``end_id``. A null text is empty;
    repeated documents are written as often as they occur. ``out_dir`` is a folder or URI that all executors can write.
    A task that runs twice replaces its own files by equal ones.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, attempt = TaskContext.get().partitionId(), TaskContext.get().taskAttemptId()
        files, folder = pyarrow.fs.FileSystem.from_uri(out_dir)
        files.create_dir(folder, recursive=True)
        dtype = "<u2" if max(word_tokenizer(definition).tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
        paths = {kind: f"{folder}/{shard:05d}.{kind}" for kind in ("tokens", "offsets", "documents")}
        total = count = 0
        streams = {kind: files.open_output_stream(f"{path}.{attempt}") for kind, path in paths.items()}
        streams["offsets"].write(np.zeros(1, "<u8").tobytes())
        for doc_ids, encoded in encoded_batches(batches, definition, end_id):
            ends = total + np.cumsum([len(ids) // 4 for ids in encoded], dtype="<u8")
            streams["tokens"].write(np.frombuffer(b"".join(encoded), dtype="<u4").astype(dtype).tobytes())
            streams["offsets"].write(ends.astype("<u8").tobytes())
            streams["documents"].write(doc_ids.fill_null(NO_ID).to_numpy(zero_copy_only=False).astype("<i8").tobytes())
            total, count = int(ends[-1]), count + len(encoded)
        for kind, stream in streams.items():
            stream.close()
            files.move(f"{paths[kind]}.{attempt}", paths[kind])
        yield pa.RecordBatch.from_pydict(
            {
                "shard": pa.array([shard], pa.int32()),
                "documents": [count],
                "tokens": [total],
                "width": pa.array([int(dtype[2])], pa.int32()),
            }
        )

    bound_batches(docs.sparkSession)
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    shards = ordered.sortWithinPartitions("doc_id").mapInArrow(write, _SHARD)
    shards.write.parquet(f"{out_dir}/shards")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    spark = docs.sparkSession
    bases = spark.read.schema(_SHARD).parquet(f"{out_dir}/shards").withColumn(
        "base", F.coalesce(F.sum("tokens").over(before), F.lit(0))
    )
    bases.write.parquet(f"{out_dir}/manifest")
    return spark.read.schema(f"{_SHARD}, base long").parquet(f"{out_dir}/manifest")


def read_token_files(spark: SparkSession, out_dir: str, most_tokens: int = 1 << 20) -> DataFrame:
    """Every document of the files in ``out_dir``: its id, its place in the corpus and its ids as 32-bit integers.

    Each task maps its shard into memory and copies out about ``most_tokens`` at a time.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = pyarrow.fs.FileSystem.from_uri(out_dir)
        for shard in (row for batch in batches for row in batch.to_pylist()):
            dtype = np.dtype(f"<u{shard['width']}")
            tokens, offsets, doc_ids = (
                _mapped(files, f"{folder}/{shard['shard']:05d}.{kind}", kind_type)
                for kind, kind_type in (("tokens", dtype), ("offsets", "<u8"), ("documents", "<i8"))
            )
            at = 0
            while at < len(doc_ids):
                limit = int(offsets[at]) + most_tokens
                end = max(at + 1, int(np.searchsorted(offsets, limit, side="right")) - 1)
                places = offsets[at : end + 1].astype(np.int64)
                ids = tokens[places[0] : places[-1]].astype("<u4").tobytes()
                local = (places - places[0]) * 4
                found = doc_ids[at:end]
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": pa.array(found, pa.int64(), mask=found == NO_ID),
                        "start": places[:-1] + shard["base"],
                        "n_tokens": np.diff(places),
                        "ids": pa.array([ids[a:b] for a, b in zip(local[:-1], local[1:])], pa.binary()),
                    }
                )
                at = end

    manifest = spark.read.schema(f"{_SHARD}, base long").parquet(f"{out_dir}/manifest")
    shards = max(1, manifest.count())
    return manifest.repartitionByRange(shards, "shard").mapInArrow(read, _DOCUMENT)


def _mapped(files: pyarrow.fs.FileSystem, path: str, dtype: np.dtype | str) -> np.ndarray:
    """The file's integers: mapped into memory on a mounted file system, else read."""
    if files.get_file_info(path).size == 0:
        return np.zeros(0, dtype)
    if isinstance(files, pyarrow.fs.LocalFileSystem):
        return np.memmap(path, dtype=dtype, mode="r")
    with files.open_input_file(path) as file:
        return np.frombuffer(file.read(), dtype=dtype)
