"""Token files, packing and dialogues: exact round trips."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from creditlens.llm.chat import rotate_perspectives
from creditlens.llm.packing import CACHED_WORDS, pack_documents
from creditlens.llm.shared_tables import new_folder
from creditlens.llm.token_files import TokenFile, read_checksums, write_token_files
from creditlens.llm.tokens import TextEncoder, default_tokenizer


def _crc(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.fixture(scope="module")
def encoded(odd_texts):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    texts = odd_texts | {15: "a <|endoftext|> inside"}
    return texts, {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}


def test_token_files_round_trip(spark, make_documents, encoded):
    texts, ids = encoded
    folder = new_folder(spark, "token-test")
    index = write_token_files(make_documents(texts), folder, default_tokenizer(), length=16)
    rows = {r["doc_id"]: r for r in read_checksums(index, folder).collect()}
    start = 0
    for i in sorted(texts):
        whole = [*ids[i], 0]
        assert tuple(rows[i])[1:] == (start, len(whole), _crc(whole))
        start += len(whole)
    one = index.where("doc_id = 10").first()
    assert TokenFile(folder, one["file"]).ids(one["first"] + 5, 3000).tolist() == ids[10][5:3005]


@pytest.mark.parametrize("length", [32, 2048])
def test_packing_places_every_id_once(make_documents, encoded, length):
    texts, ids = encoded
    pieces = pack_documents(make_documents(texts), default_tokenizer(), length).collect()
    for i in texts:
        whole, at = [*ids[i], 1], 0
        for piece in sorted((p for p in pieces if p["doc_id"] == i), key=lambda p: p["start"]):
            assert (piece["start"], piece["doc_tokens"]) == (at, len(whole))
            assert piece["ids_crc32"] == _crc(whole[at : at + piece["length"]])
            at += piece["length"]
        assert at == len(whole)
    ends = {}
    for piece in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert piece["offset"] == ends.get(piece["sequence_id"], 0)
        ends[piece["sequence_id"]] = piece["offset"] + piece["length"]
    assert max(ends.values()) <= length
    assert sum(end < length for end in ends.values()) <= 8


def test_empty_and_repeated_documents(make_documents, spark):
    documents = make_documents([(1, "same"), (1, "same"), (None, None)])
    assert len(pack_documents(documents, default_tokenizer()).collect()) == 3
    empty = documents.where("doc_id < 0")
    assert pack_documents(empty, default_tokenizer()).collect() == []
    folder = new_folder(spark, "token-test")
    assert read_checksums(write_token_files(empty, folder, default_tokenizer()), folder).collect() == []


def test_perspectives(spark):
    """The dialogue is made up for the test."""
    turns = [
        (1, 2, "ann", "Fine, bob."),
        (1, 0, "system", "Be kind."),
        (1, 1, "bob", "Hi ann!"),
        (1, 3, None, None),
        (2, 0, "system", "Nobody answers."),
        (None, None, "eve", "Lost."),
        (3, 700, "bob", "Late."),
        (3, 1, "ann", "Early."),
        (3, 1, "ann", "Early."),
    ]
    table = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, part string")
    rows = {(r["conv_id"], r["speaker"], r["part"]): r for r in rotate_perspectives(table).collect()}
    assert set(rows) == {
        (1, "ann", 0), (1, "bob", 0), (1, "unknown", 0), (None, "eve", -1),
        (3, "ann", 0), (3, "bob", 0), (3, "ann", 1), (3, "bob", 1),
    }
    ann = rows[1, "ann", 0]
    assert ann["dialogue"] == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user name=bob\nHi ann!<|im_end|>\n"
        "<|im_start|>assistant\nFine, bob.<|im_end|>\n<|im_start|>user name=unknown\n<|im_end|>\n"
    )
    said = {key: [r["dialogue"][s["start"] :][: s["length"]] for s in r["trained"]] for key, r in rows.items()}
    assert said[1, "ann", 0] == ["Fine, bob.<|im_end|>"]
    assert said[3, "ann", 0] == ["Early.<|im_end|>"] * 2
    assert said[3, "ann", 1] == []
    assert rotate_perspectives(table.where("turn < 0")).collect() == []


def test_rows_stay_short_where_turn_numbers_repeat_or_lack(spark):
    """The dialogues are made up for the test."""
    turns = [(None, None, "ann", f"Line {i}.") for i in range(50)] + [(None, None, "ann", "Again.")] * 45
    turns += [(1, i // 20, "ann", f"Turn {i // 20}, {i}.") for i in range(60)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    rows = sorted(rotate_perspectives(table, part_turns=10).collect(), key=lambda r: (r["conv_id"] or 0, r["piece"]))
    assert [r["n_turns"] for r in rows] == [10] * 9 + [5] + [10] * 6
    said = [r["dialogue"][s["start"] :][: s["length"]].removesuffix("<|im_end|>") for r in rows for s in r["trained"]]
    assert sorted(said) == sorted(text for *_, text in turns)
    assert [text[5] for text in said[95:]] == ["0"] * 20 + ["1"] * 20 + ["2"] * 20


def test_words_met_again_are_encoded_once_while_packing(monkeypatch):
    # 300,000 made-up words, each met twice.
    letters = "abcdefghijklmnopqrstuvwxyz"
    words = ["".join(letters[n // 26**place % 26] for place in range(4)) for n in range(300_000)]
    texts = [" " + " ".join(words[start : start + 1_000]) for start in range(0, len(words), 1_000)]
    text_encoder = TextEncoder(default_tokenizer(), CACHED_WORDS)
    encoded, encode_words = [], text_encoder._encode_words
    monkeypatch.setattr(text_encoder, "_encode_words", lambda new: encoded.append(len(new)) or encode_words(new))
    first, second = ([ids for i in range(0, 300, 100) for ids in text_encoder.encode(texts[i : i + 100])] for _ in range(2))
    assert first == second
    assert sum(encoded) == len(words)
