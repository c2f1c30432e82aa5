"""SentencePiece ids of whole texts, from a table of distinct words.

A SentencePiece model marks white space and splits the marked text into pieces.
Where no piece has a marker after another character, none can cross from one
word to the next. A text's ids are then those of its marked words in order, so
each distinct word has to be segmented only once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from creditlens.llm.words import slices
from creditlens.sources.tables import load_table

MODEL_FILE = "piece_bpe_32k.model"
MARKER = "▁"
# A word with the spaces that lead to it.
_MARKED_WORD = re.compile(" +[^ ]*")
# About so many distinct words are remembered by a task's Python process.
KNOWN_WORDS = 500_000
# Texts with white space, letters and signs that a normalising model would change.
_PROBE = "  a  ﬁ Ａ\t½ é \n b "


def default_model() -> str:
    """Path of the model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


class PieceEncoder:
    """Encodes and decodes texts with one model, each distinct marked word once.

    `words` is the table of segmented words. When its newer half is full, it takes the
    place of the older half, from which words that are met again come back, so
    memory stays bounded and frequent words stay known.
    """

    def __init__(self, path: str, known_words: int = KNOWN_WORDS):
        self.model = SentencePieceProcessor(model_file=path)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        if any(MARKER in piece.lstrip(MARKER) for piece in pieces) or self.model.decode(self.model.encode(_PROBE)) != _PROBE:
            raise ValueError(f"{path}: pieces cross white space, or texts are normalised")
        self.known_words = known_words
        # A single space is a marker alone, which the model would drop as an empty text.
        self.words = {" ": self._packed([self.model.piece_to_id(MARKER)])}
        self.older: dict[str, bytes] = {}

    @staticmethod
    def _packed(ids: list[int]) -> bytes:
        return np.array(ids, "<u4").tobytes()

    def _learn(self, found: set[str]) -> None:
        if len(self.words) > self.known_words // 2:
            self.older, self.words = self.words, {" ": self.words[" "]}
        new = found - self.words.keys()
        again = new & self.older.keys()
        self.words.update((word, self.older[word]) for word in again)
        new = list(new - again)
        # The model puts a marker before a text, which stands for the word's first space.
        segmented = self.model.encode([word[1:] for word in new], num_threads=1)
        self.words.update(zip(new, map(self._packed, segmented), strict=True))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text with begin and end id, as packed little-endian 32-bit integers."""
        split = [_MARKED_WORD.findall(" " + text.replace(MARKER, " ")) if text else [] for text in texts]
        self._learn(set().union(*split))
        begin, end = self._packed([self.model.bos_id()]), self._packed([self.model.eos_id()])
        return [begin + b"".join(map(self.words.__getitem__, words)) + end for words in split]

    def decode(self, packed: bytes) -> str:
        """The text that the model makes of packed ids."""
        return self.model.decode(np.frombuffer(packed, "<u4").tolist())


@lru_cache(maxsize=1)
def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of this Python process for the model at `path`."""
    return PieceEncoder(path)


def encode_pieces(documents: DataFrame, model: str) -> DataFrame:
    """Encode every whole text: doc_id and ids, packed little-endian 32-bit integers.

    `documents` has doc_id and text; `model` is the path of a SentencePiece file on
    every machine, whose pieces must not cross white space and which must not
    normalise texts. Ids equal those of the library for the whole text, with begin
    and end id. A null or empty text has these two only. Repeated rows and null ids
    are encoded like others, other columns are not read, and an empty table gives
    no rows. Nothing is shuffled: every process keeps its own table of words.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model)
        for batch in slices(batches):
            ids = pa.array(encoder.encode(batch["text"].to_pylist()), pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], ids], ["doc_id", "ids"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(encode, f"doc_id {id_type}, ids binary")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """Turn the ids of `encode_pieces` back into texts: doc_id, ids and text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model)
        for batch in slices(batches):
            texts = pa.array(map(encoder.decode, batch["ids"].to_pylist()), pa.string())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], texts], ["doc_id", "ids", "text"])

    id_type = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.mapInArrow(decode, f"doc_id {id_type}, ids binary, text string")


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and SHA-256 of the ids of every document, and SHA-256 of the text decoded from them."""
    model = default_model()
    decoded = decode_pieces(encode_pieces(load_table(spark, data_dir, "documents"), model), model)
    return decoded.selectExpr(
        "doc_id", "cast(octet_length(ids) / 4 as long) as n_tokens",
        "sha2(ids, 256) as ids_sha256", "sha2(text, 256) as decoded_sha256",
    )
