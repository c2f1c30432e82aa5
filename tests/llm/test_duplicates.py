"""Exact and near duplicates against plain Python."""

from __future__ import annotations

import hashlib
import re

import pytest

from creditlens.llm import near_duplicates as near
from creditlens.llm.exact_dedup import exact_duplicates, without_exact_duplicates
from creditlens.llm.near_duplicates import near_duplicates, without_near_duplicates

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _shingles(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _components(texts: dict) -> dict:
    sets = {i: _shingles(text) for i, text in texts.items()}
    part = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    part[a] = part[b] = min(part[a], part[b])
    return {i: (len(sets[i]), part[i]) for i in texts}


def test_exact_duplicates_of_odd_texts(make_documents, odd_texts):
    rows = {r["doc_id"]: r for r in exact_duplicates(make_documents(odd_texts)).collect()}
    bare = {i: re.sub(r"[\x20\x09-\x0D]", "", text or "") for i, text in odd_texts.items()}
    for i, content in bare.items():
        equal = [j for j in bare if bare[j] == content]
        keep = min(equal, key=lambda j: (-len(odd_texts[j] or ""), j))
        assert rows[i]["text_sha256"] == hashlib.sha256(content.encode()).hexdigest()
        assert (rows[i]["keep_id"], rows[i]["group_size"], rows[i]["kept"]) == (keep, len(equal), i == keep)


def test_exact_duplicates_keep_one_of_repeated_rows(make_documents):
    documents = make_documents([(1, "a b"), (1, "a b"), (2, "ab"), (None, "a  b"), (None, "c"), (3, "d")])
    kept = without_exact_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect()) == [(0, "a  b"), (0, "c"), (3, "d")]


def test_near_duplicates_of_odd_texts(make_documents, odd_texts):
    found = near_duplicates(make_documents(odd_texts)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == _components(odd_texts)


@pytest.mark.parametrize("block_shingles", [300, near.BLOCK_SHINGLES])
def test_near_duplicates_in_a_group_of_many_copies(make_documents, monkeypatch, block_shingles):
    """Each text has its own edits, so some link to the original only through others."""
    monkeypatch.setattr(near, "BLOCK_SHINGLES", block_shingles)
    words = [f"w{i}" for i in range(60)]
    texts = {}
    for i in range(40):
        own = list(words)
        for edit in range(i % 5):
            own[(7 * i + 13 * edit) % 60] = f"edit{i}x{edit}"
        texts[i + 1] = " ".join(own)
    texts |= {100 + i: " ".join([*words[:30], *(f"own{i}y{j}" for j in range(40))]) for i in range(10)}
    found = near_duplicates(make_documents(texts)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == _components(texts)


def test_near_duplicates_keep_one_document_of_each_component(make_documents, odd_texts):
    documents = make_documents(odd_texts)
    kept = without_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert {r["doc_id"] for r in kept.collect()} == {
        i for i, (_, component) in _components(odd_texts).items() if i == component
    }


def test_empty_tables_give_empty_results(make_documents):
    empty = make_documents({1: "x"}).where("doc_id < 0")
    for operator in (exact_duplicates, near_duplicates, without_exact_duplicates, without_near_duplicates):
        assert operator(empty).collect() == []
