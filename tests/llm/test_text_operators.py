"""Mixing, licenses, fingerprints, language model and toxicity on made-up texts."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from creditlens.llm.fingerprints import compare_versions, fingerprint, piece_codes
from creditlens.llm.language_model import score_documents
from creditlens.llm.licenses import PHRASES, rules, scan_licenses
from creditlens.llm.mixing import mix_sources, repeat_by_mix
from creditlens.llm.toxicity import score_toxicity, without_toxic

LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def _by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_mix_meets_targets(spark):
    sizes = {"a": [5, 0, 40], "b": [100] * 30, None: [7] * 9, "c": [1]}
    rows = [(n, " w" * size, s) for n, (s, size) in enumerate((s, x) for s, own in sizes.items() for x in own)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    source = {n: s for n, _, s in rows}
    taken, target = Counter(), {}
    for r in mixed:
        assert 0 <= r["taken"] <= 2 * r["size"]
        taken[source[r["doc_id"]]] += r["taken"]
        target[source[r["doc_id"]]] = r["target"]
    # Weights 3, 1, 2, 3 for a, b, c and null; all but b stop at twice their size.
    wanted = {"a": 90.0, "c": 2.0, None: 126.0}
    assert {s: target[s] for s in wanted} == wanted
    assert math.isclose(target["b"], 1.5 * 3109 - 218)
    assert all(0 <= target[s] - taken[s] <= 2 for s in sizes)


def test_mix_of_odd_texts(make_documents, odd_texts):
    documents = make_documents([*odd_texts.items(), (3, "one"), (None, "x y")])
    first, second = (sorted(map(tuple, mix_sources(documents).collect()), key=str) for _ in range(2))
    assert first == second and len(first) == len(odd_texts) + 2
    assert repeat_by_mix(documents).columns == documents.columns
    assert mix_sources(documents.where("doc_id < 0")).collect() == []


def test_license_places(make_documents, odd_texts):
    texts = odd_texts | {
        20: "MIT License. mit-license; the MIT licenses",
        21: "Licensed under the Apache License, Version 2.0 (the License)",
        22: "GNU Lesser General Public License version 3 or later",
        23: "mit\nlicense " * 2000,
        24: "permit license",
    }
    found = _by_id(scan_licenses(make_documents(texts)))
    for i, text in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        places = [
            (at, label)
            for phrase, label in PHRASES
            for at in range(len(words))
            if words[at : at + len(phrase.split())] == phrase.split()
        ]
        row = found[i]
        assert (row["n_words"], row["n_base"]) == (len(words), len(places))
        assert (row["first_word"], row["last_word"]) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert row["base_labels"] == ",".join(sorted({label for _, label in places}))
    assert found[21]["labels"] == "apache,apache-2.0"
    assert found[22]["labels"] == "gpl,lgpl-3.0-or-later"
    assert found[24]["labels"] == "" and found[24]["score"] == 0


def test_license_notices_by_short_name_and_inside_texts(make_documents):
    """The notices are made up for the test, after usual wording."""
    lead = "some words that stand before the notice and fill the text a little more than that " * 2
    cases = {
        "Licensed under GPL v3": "gpl-3.0",
        "Released under the AGPL 3.0": "agpl-3.0",
        "This file is licensed under MPL 2.0.": "mpl-2.0",
        "The EPL season has begun": "",
        "Copyright (c) 2020 Jane Doe Permission is hereby granted, free of charge, to any person obtaining a copy": "mit",
        "Copyright (c) 2020 Jane Doe Permission to use, copy, modify, and/or distribute this software for any purpose": "isc",
        "Copyright (c) 2020 Jane Doe. All rights reserved. Redistribution and use in source and binary forms, "
        "with or without modification": "bsd,proprietary",
        "Creative Commons Attribution-NonCommercial 4.0 or else Creative Commons Attribution 4.0": "cc-by-4.0,cc-by-nc-4.0",
    }
    found = _by_id(scan_licenses(make_documents(dict(enumerate(lead + text + " and so on" for text in cases)))))
    assert {text: found[i]["labels"] for i, text in enumerate(cases)} == cases


def test_license_rules_are_valid_patterns():
    made = rules()
    assert len(made) > 200
    assert all(re.compile(pattern) and 0 < priority <= 100 for _, _, pattern, priority in made)


def test_fingerprints(make_documents, odd_texts):
    documents = make_documents(odd_texts).withColumn("edited_text", F.concat("text", F.lit(" more")))
    rows = _by_id(compare_versions(documents.withColumn("next_text", F.lit("something else"))))
    by_text = {}
    for i, text in odd_texts.items():
        by_text.setdefault(text or "", set()).add(rows[i]["fingerprint"])
        assert 0 <= rows[i]["near_edited"] <= 1
    assert all(len(prints) == 1 for prints in by_text.values())
    assert len(set.union(*by_text.values())) == len(by_text)
    assert rows[10]["near_edited"] > 0.95 and rows[10]["near_next"] < 0.05
    assert len(rows[10]["changed_sections"]) == 1
    assert rows[0]["near_edited"] == 1


def test_fingerprints_locate_insertions(spark):
    """The texts are made up for the test."""
    sentences = [f"Sentence {i} tells how {i * i} boats came home. " for i in range(400)]
    plain = [f"word{i * 31 % 1009} " for i in range(3000)]
    rows = []
    for number, parts in enumerate((sentences, plain)):
        text = "".join(parts)
        edits = ("".join([*parts[:3], "Nobody had seen this before. ", *parts[3:]]), "".join(parts[:3] + parts[4:]), text)
        rows += [(10 * number + i, text, edited, None) for i, edited in enumerate(edits)]
    found = _by_id(compare_versions(spark.createDataFrame(rows, "doc_id long, text string, edited_text string, next_text string")))
    for i, row in found.items():
        assert row["near_edited"] > 0.95
        if i % 10 == 2:
            assert row["changed_sections"] == row["new_sections"] == []
        else:
            assert 1 <= len(row["changed_sections"] + row["new_sections"]) <= 5
            assert max(row["changed_sections"] + row["new_sections"]) <= 2


def test_fingerprints_tell_many_short_texts_apart(spark):
    texts = spark.range(300_000).select(F.concat(F.lit("text "), "id").alias("text"))
    prints = texts.select(fingerprint(piece_codes(F.col("text"))).alias("fingerprint"))
    assert prints.distinct().count() == 300_000


def _brute_force_scores(texts):
    """Number of words and mean log score of each text, from counts over all the others."""
    words = {i: (text or "").translate(LOWER).split() for i, text in texts.items()}
    every, pairs_of_all = Counter(), Counter()
    for own in words.values():
        every.update(own)
        pairs_of_all.update(zip(own, own[1:]))
    for i, own in words.items():
        single, pairs = Counter(own), Counter(zip(own, own[1:]))
        rest, score = max(sum(every.values()) - len(own), 1), 0.0
        for at, word in enumerate(own):
            pair = (own[at - 1], word)
            if at and pairs_of_all[pair] > pairs[pair]:
                score += math.log((pairs_of_all[pair] - pairs[pair]) / (every[pair[0]] - single[pair[0]]))
            else:
                score += math.log(max(every[word] - single[word], 0.5) / rest * (0.4 if at else 1))
        yield i, len(own), score / len(own) if own else None


@pytest.mark.parametrize("frequent", [0, 7, 1 << 19])
def test_scores_leave_the_document_itself_out(make_documents, odd_texts, frequent):
    """The result is the same however many words and pairs are counted beforehand."""
    texts = odd_texts | {21: "a b c", 22: "a b d", 23: "x", 24: "b c a b c", 25: "the cat0 sat on a b"}
    scored = _by_id(score_documents(make_documents(texts), frequent))
    assert len(scored) == len(texts)
    for i, n_words, score in _brute_force_scores(texts):
        assert scored[i]["n_words"] == n_words
        assert scored[i]["score"] is None if score is None else abs(scored[i]["score"] - score) < 0.02


def test_scores_of_empty_and_repeated_rows(make_documents):
    documents = make_documents([(1, "a b"), (1, "a b"), (None, "a c"), (None, None)])
    assert {i: r["n_words"] for i, r in _by_id(score_documents(documents)).items()} == {1: 4, None: 2}
    assert score_documents(documents.where("doc_id < 0")).collect() == []


def test_toxicity_learns_from_labels(spark, make_documents, odd_texts):
    """The insults are made up for the test."""
    texts = {i: f"today number{i} was {'a vile grumblor' if i % 3 == 0 else 'a calm evening'} indeed" for i in range(600)}
    labels = spark.createDataFrame([(i, int(i % 3 == 0), None) for i in texts], "doc_id long, toxic int, quality int")
    documents = make_documents(texts | {1000 + i: text for i, text in odd_texts.items()})
    rows = _by_id(score_toxicity(documents, labels))
    assert len(rows) == len(texts) + len(odd_texts)
    assert all(rows[i]["predicted"] == (i % 3 == 0) for i in texts if rows[i]["held_out"])
    assert all(0 <= r["score"] <= 1 for r in rows.values())
    kept = without_toxic(documents, labels)
    assert kept.columns == documents.columns and kept.count() >= 400
    assert {r["score"] for r in score_toxicity(documents, labels.where("toxic > 1")).collect()} == {0.5}
    assert score_toxicity(documents.where("doc_id < 0"), labels).collect() == []
