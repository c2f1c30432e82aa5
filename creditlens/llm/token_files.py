"""Token ids in Arrow stream files of equal-length sequences with masks."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.llm.shared_tables import keep, new_folder
from creditlens.llm.tokens import default_tokenizer, encoder
from creditlens.llm.words import slices
from creditlens.sources.tables import load_table

SEQUENCE_TOKENS = 2048
BATCH_SEQUENCES = 256
END_ID = 0


def _write_batch(writer: pa.ipc.RecordBatchStreamWriter, ids: np.ndarray, length: int) -> None:
    """Write ids as sequences; the last one is padded with 0 where its mask is false."""
    padded = np.zeros(-(-len(ids) // length) * length, ids.dtype)
    padded[: len(ids)] = ids
    mask = pa.array(np.arange(len(padded)) < len(ids))
    columns = [pa.FixedSizeListArray.from_arrays(values, length) for values in (pa.array(padded), mask)]
    writer.write_batch(pa.RecordBatch.from_arrays(columns, schema=writer_schema(ids.dtype, length)))


def writer_schema(dtype: np.dtype, length: int) -> pa.Schema:
    """Columns of a token file: ids and mask, one row per sequence."""
    return pa.schema(
        [
            ("ids", pa.list_(pa.from_numpy_dtype(dtype), length)),
            ("mask", pa.list_(pa.bool_(), length)),
        ]
    )


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int = END_ID,
    length: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Encode all texts and write their ids to files in `folder`, in order of doc_id.

    `documents` has doc_id and text. `folder` must be reachable by every executor
    and by pyarrow; `tokenizer` is the path of a tokenizer file. Each task writes
    the ids of its range of documents as one file, an Arrow stream of batches with
    `length` ids and mask bits a row. Returns part, file, doc_id, first and
    n_tokens: where in its file each document begins, and its ids with the end id.

    A failed task may leave a file behind that no row names. A null or empty text
    has the end id only, null ids come first, and repeated rows follow each other.
    Other columns are not read. An empty table gives no rows.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        end = np.array([end_id], encode.dtype).tobytes()
        part = TaskContext.get().partitionId()
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base)
        name = f"{base}/part-{part:06d}-{uuid.uuid4().hex}.arrow"
        full = BATCH_SEQUENCES * length
        with (
            store.open_output_stream(name) as sink,
            pa.ipc.new_stream(sink, writer_schema(encode.dtype, length)) as writer,
        ):
            waiting, first = np.empty(0, encode.dtype), 0
            for batch in slices(batches):
                packed = encode.encode(batch["text"].to_pylist())
                sizes = np.array([len(p) // encode.dtype.itemsize + 1 for p in packed], np.int64)
                waiting = np.concatenate([waiting, np.frombuffer(b"".join(p + end for p in packed), encode.dtype)])
                while len(waiting) >= full:
                    _write_batch(writer, waiting[:full], length)
                    waiting = waiting[full:]
                starts = first + np.cumsum(sizes) - sizes
                first += int(sizes.sum())
                count = len(packed)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * count), pa.array([name] * count), batch["doc_id"], pa.array(starts), pa.array(sizes)],
                    ["part", "file", "doc_id", "first", "n_tokens"],
                )
            if len(waiting):
                _write_batch(writer, waiting, length)

    id_type = documents.schema["doc_id"].dataType.simpleString()
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return keep(
        ordered.mapInArrow(write, f"part long, file string, doc_id {id_type}, first long, n_tokens long"), "token-index"
    )


class TokenFile:
    """Random access to the ids of one token file, without copying a local file."""

    def __init__(self, folder: str, name: str):
        store, _ = fs.FileSystem.from_uri(folder)
        local = isinstance(store, fs.LocalFileSystem)
        source = pa.memory_map(name) if local else store.open_input_file(name)
        self.batches = []
        for batch in pa.ipc.open_stream(source):
            self.batches.append(batch["ids"].flatten().to_numpy(zero_copy_only=True))
        self.batch_ids = len(self.batches[0]) if self.batches else 1

    def ids(self, first: int, count: int) -> np.ndarray:
        """`count` ids from position `first` of the file."""
        found = []
        while count:
            number, at = divmod(first, self.batch_ids)
            found.append(self.batches[number][at : at + count])
            first, count = first + len(found[-1]), count - len(found[-1])
        return found[0] if len(found) == 1 else np.concatenate(found or [np.empty(0, np.uint16)])


def read_checksums(index: DataFrame, folder: str) -> DataFrame:
    """Read every document of `index` back from its file and sum up its ids.

    Returns doc_id, start (ids of all documents before it), n_tokens and
    ids_crc32, over the ids as little-endian 32-bit integers.
    """
    parts = index.groupBy("part").agg(F.sum("n_tokens").alias("ids"))
    before = F.sum("ids").over(Window.orderBy("part")) - F.col("ids")
    starts = keep(parts.select(F.col("part").alias("of"), before.alias("before")), "token-file-starts")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        for batch in batches:
            sums = []
            for wanted, first, count in zip(*(batch[c].to_pylist() for c in ("file", "first", "n_tokens")), strict=True):
                if wanted != name:
                    name, file = wanted, TokenFile(folder, wanted)
                sums.append(zlib.crc32(file.ids(first, count).astype("<u4").tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["start"], batch["n_tokens"], pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    id_type = index.schema["doc_id"].dataType.simpleString()
    placed = index.join(starts, index["part"] == starts["of"]).withColumn("start", F.col("before") + F.col("first"))
    return placed.select("file", "first", "doc_id", "start", "n_tokens").mapInArrow(
        read, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long"
    )


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files in the shared folder and read them back."""
    folder = new_folder(spark, "token-files")
    return read_checksums(write_token_files(load_table(spark, data_dir, "documents"), folder, default_tokenizer()), folder)
