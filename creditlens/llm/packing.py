"""Packing documents into training sequences next to lexically similar ones."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.shared_tables import keep
from creditlens.llm.tokens import default_tokenizer, encoder
from creditlens.llm.words import slices
from creditlens.sources.tables import load_table

SEQUENCE_TOKENS = 2048
END_ID = 1
# An index shard holds at most so many documents, and about so many tokens.
SHARD_DOCUMENTS = 1024
SHARD_TOKENS = 2_000_000
# Terms of a seed document that are looked up.
QUERY_TERMS = 12
K1, B = 1.2, 0.75
# Words that a worker remembers while it encodes; it forgets them before it builds an index.
CACHED_WORDS = 1_000_000


def _term_counts(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct ids of a document and how often each occurs."""
    ordered = np.sort(ids.astype(np.uint32))  # wider integers sort faster
    ends = np.append(np.flatnonzero(ordered[1:] != ordered[:-1]), len(ordered) - 1)
    times = ends + 1
    times[1:] -= times[:-1].copy()
    return ordered[ends], times


class Bm25Shard:
    """Inverted index of token ids over a few documents, with the idf of the whole corpus."""

    def __init__(self, documents: list[np.ndarray], idf: np.ndarray, mean_tokens: float):
        terms, owners, weights, self.queries = [], [], [], []
        for number, ids in enumerate(documents):
            own, times = _term_counts(ids)
            weight = idf[own] * times * (K1 + 1) / (times + K1 * (1 - B + B * len(ids) / mean_tokens))
            terms.append(own)
            owners.append(np.full(len(own), number, np.int32))
            weights.append(weight)
            best = np.argpartition(-weight, QUERY_TERMS)[:QUERY_TERMS] if len(own) > QUERY_TERMS else slice(None)
            self.queries.append(own[best])
        every = np.concatenate(terms)
        order = np.argsort(every, kind="stable")
        self.owners, self.weights = np.concatenate(owners)[order], np.concatenate(weights)[order]
        self.starts = np.searchsorted(every[order], np.arange(len(idf) + 1))
        self.size = len(documents)

    def neighbours(self, number: int, unused: np.ndarray) -> np.ndarray:
        """Unused documents that share a query term with document `number`, best first."""
        spans = [slice(self.starts[term], self.starts[term + 1]) for term in self.queries[number]]
        owners = np.concatenate([self.owners[span] for span in spans])
        weights = np.concatenate([self.weights[span] for span in spans])
        scores = np.bincount(owners, weights, self.size)
        found = np.flatnonzero((scores > 0) & unused)
        return found[np.argsort(-scores[found], kind="stable")]


class Packer:
    """Fills one sequence after another with pieces (row, start, length, sequence, offset)."""

    def __init__(self, first_sequence: int, length: int):
        self.sequence, self.length, self.offset = first_sequence, length, 0

    def place(self, row: int, start: int, count: int) -> tuple[int, int, int, int, int]:
        """Put as many of `count` tokens into the open sequence as fit."""
        taken = min(count, self.length - self.offset)
        piece = (row, start, taken, self.sequence, self.offset)
        self.offset += taken
        if self.offset == self.length:
            self.sequence, self.offset = self.sequence + 1, 0
        return piece

    def pack(self, documents: list[np.ndarray], shard: Bm25Shard) -> Iterator[tuple[int, int, int, int, int]]:
        """Place all documents of a shard, each seed followed by its unused neighbours.

        The neighbour that ends a sequence is cut there, and its rest is the next
        seed. The last sequence stays open for the next shard.
        """
        placed = np.zeros(len(documents), np.int64)
        sizes = np.array([len(ids) for ids in documents])
        for first in range(len(documents)):
            seed = first
            while placed[seed] < sizes[seed]:
                while placed[seed] < sizes[seed]:
                    piece = self.place(seed, int(placed[seed]), int(sizes[seed] - placed[seed]))
                    placed[seed] += piece[2]
                    yield piece
                if not self.offset:
                    break
                for other in shard.neighbours(seed, placed == 0):
                    piece = self.place(int(other), 0, int(sizes[other]))
                    placed[other] = piece[2]
                    yield piece
                    if not self.offset:
                        seed = other
                        break


def _shards(batches: Iterator[pa.RecordBatch], dtype: np.dtype) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Documents of a partition in runs that fit an index shard."""
    names, held, size = [], [], 0
    for batch in batches:
        for name, packed in zip(batch["doc_id"], batch["ids"], strict=True):
            names.append(name)
            held.append(np.frombuffer(packed.as_buffer(), dtype))
            size += len(held[-1])
            if len(held) >= SHARD_DOCUMENTS or size >= SHARD_TOKENS:
                yield names, held
                names, held, size = [], [], 0
    if held:
        yield names, held


def _topic(ids: np.ndarray) -> int:
    """The highest id that occurs more than once, or 0."""
    own, times = _term_counts(ids)
    return int(own[times > 1][-1:].sum())


def _encoded(documents: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, packed ids with the end id, and a topic to sort by.

    The topic is the highest id that a text has more than once. The vocabulary
    lists frequent tokens first, so this is a rare word that the text is about.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_encoder = encoder(tokenizer, CACHED_WORDS)
        end = np.array([END_ID], text_encoder.dtype).tobytes()
        for batch in slices(batches):
            packed = [ids + end for ids in text_encoder.encode(batch["text"].to_pylist())]
            topics = [_topic(np.frombuffer(ids, text_encoder.dtype)) for ids in packed]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(packed, pa.binary()), pa.array(topics, pa.int32())], ["doc_id", "ids", "topic"]
            )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(encode, f"doc_id {id_type}, ids binary, topic int")


def _document_frequencies(encoded: DataFrame, tokenizer: str) -> tuple[np.ndarray, int, int]:
    """In how many texts each token id occurs; number of texts and of tokens."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_encoder = encoder(tokenizer, CACHED_WORDS)
        totals = np.zeros(text_encoder.tokenizer.get_vocab_size() + 2, np.int64)
        for batch in batches:
            for packed in batch["ids"]:
                ids = np.frombuffer(packed.as_buffer(), text_encoder.dtype)
                totals[_term_counts(ids)[0]] += 1
                totals[-2:] += (1, len(ids))
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["id", "count"])

    size = encoder(tokenizer, CACHED_WORDS).tokenizer.get_vocab_size()
    sums = encoded.select("ids").mapInArrow(count, "id long, count long").groupBy("id").agg(F.sum("count").alias("count"))
    rows = sums.toPandas()
    totals = np.zeros(size + 2, np.int64)
    totals[rows["id"].to_numpy()] = rows["count"].to_numpy()
    return totals[:-2], int(totals[-2]), int(totals[-1])


def pack_documents(documents: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack all texts into sequences of `length` tokens, similar ones together.

    `documents` has doc_id and text; `tokenizer` is the path of a tokenizer file.
    Returns one row per piece of a document: doc_id, start, length, ids_crc32
    (over the ids as little-endian 32-bit integers), doc_tokens, sequence_id and
    offset. Every id of every document, the end id included, lies in one piece.

    Documents are sorted by topic into ranges, and each range is indexed in
    shards of bounded size. A seed document opens a sequence; its best unused
    neighbours by BM25, with document frequencies of the whole corpus, fill it.
    Only the last sequence of each task has padding.

    A null or empty text has the end id only. Repeated rows are packed each, with
    pieces of their own. Other columns are not read. An empty table gives an
    empty result.
    """
    encoded = keep(_encoded(documents, tokenizer), "encoded-documents")
    frequencies, n_documents, n_tokens = _document_frequencies(encoded, tokenizer)
    idf = np.log1p((n_documents - frequencies + 0.5) / (frequencies + 0.5))
    mean_tokens = n_tokens / max(1, n_documents)
    dtype = encoder(tokenizer, CACHED_WORDS).dtype

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(TaskContext.get().partitionId() << 32, length)
        # Texts are encoded by now, so the encoder that this worker holds makes room.
        encoder.cache_clear()
        for names, held in _shards(slices(batches), dtype):
            pieces = np.array(list(packer.pack(held, Bm25Shard(held, idf, mean_tokens))), np.int64)
            rows, starts, lengths, sequences, offsets = pieces.T
            sums = [
                zlib.crc32(held[row][start : start + count].astype("<u4").tobytes())
                for row, start, count in zip(rows, starts, lengths, strict=True)
            ]
            sizes = np.array([len(ids) for ids in held])
            ids = pa.array([name.as_py() for name in names], names[0].type).take(pa.array(rows))
            yield pa.RecordBatch.from_arrays(
                [ids, *map(pa.array, (starts, lengths, np.array(sums, np.int64), sizes[rows], sequences, offsets))],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"],
            )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    spread = F.xxhash64("doc_id").alias("spread")
    return (
        encoded.select("topic", spread, "doc_id", "ids")
        .repartitionByRange("topic", "spread")
        .sortWithinPartitions("topic", "spread", "ids")
        .select("doc_id", "ids")
        .mapInArrow(
            pack,
            f"doc_id {id_type}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long",
        )
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack_documents(load_table(spark, data_dir, "documents"), default_tokenizer())
