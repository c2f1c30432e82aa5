"""Dialogue repair, clustering and SentencePiece ids against brute force and the library itself."""

from __future__ import annotations

import hashlib
import heapq
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from creditlens.llm.centroid_clusters import cluster_vectors
from creditlens.llm.conversation_repair import BLOCK_TURNS, cheapest_edits, plan_repairs, repair_report, repaired_turns
from creditlens.llm.sentence_pieces import PieceEncoder, decode_pieces, default_model, encode_pieces


def _search(turns: str) -> tuple[int, str]:
    """Least cost and first audit, by trying edits in order of (cost, letters)."""
    following = {"": "su", "s": "u", "u": "a", "a": "u"}
    waiting = [(0, "", 0, "")]
    done = set()
    while True:
        cost, edits, at, last = heapq.heappop(waiting)
        if at == len(turns) and last in ("", "a"):
            return cost, edits
        if (at, last) in done:
            continue
        done.add((at, last))
        for role in following[last].replace("s", ""):
            heapq.heappush(waiting, (cost + 3, edits + "I", at, role))
        if at < len(turns):
            turn = turns[at]
            heapq.heappush(waiting, (cost + 4, edits + "D", at + 1, last))
            if turn != "-":
                extra = 3 * turn.isupper()
                if turn.lower() in following[last]:
                    heapq.heappush(waiting, (cost + extra, edits + "K", at + 1, turn.lower()))
                for role in following[last].replace("s", ""):
                    heapq.heappush(waiting, (cost + extra + 3, edits + "R", at + 1, role))


def test_auction_finds_first_of_cheapest_edits():
    draw = random.Random(3)
    for _ in range(600):
        turns = "".join(draw.choices("suaxSUA-", [1, 6, 6, 1, 1, 2, 2, 2], k=draw.randrange(14)))
        assert cheapest_edits(turns) == _search(turns), turns
    for size in (BLOCK_TURNS, BLOCK_TURNS + 1, 5 * BLOCK_TURNS):
        turns = "".join(draw.choices("suaxSUA-", [1, 6, 6, 1, 1, 2, 2, 2], k=size))
        assert cheapest_edits(turns) == _search(turns)


def test_repaired_dialogues(spark):
    """The dialogues are made up for the test."""
    turns = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 3, "user", "Two"), (2, 4, "assistant", "Three. \n"),
        (3, None, None, None), (3, None, "user", ""),
        (None, 5, "user", "Lost."), (None, None, "bob", "Who?"),
    ]
    turns += [(4, None, "user", "Same.")] * 500
    table = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, audit string")
    report = {r["conv_id"]: tuple(r)[1:] for r in repair_report(table).collect()}

    def sha(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    assert report == {
        1: (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be kind.\nuser:Hi!\nassistant:Hello.")),
        2: (2, 0, 1, 1, 2, 8, "KDDK", sha("user:One.\nassistant:Three. \n")),
        3: (0, 2, 0, 0, 1, 8, "DD", sha("")),
        4: (0, 0, 499, 0, 499, 4 * 499 + 3, "K" + "D" * 499 + "I", sha("user:Same.\nassistant:")),
        None: (0, 0, 0, 0, 1, 6, "RR", sha("user:Who?\nassistant:Lost.")),
    }
    lines = repaired_turns(table, plan_repairs(table)).where("conv_id = 2").collect()
    assert [tuple(r)[1:] for r in lines] == [(0, "K", "user", "One."), (1, "K", "assistant", "Three. \n")]
    assert repair_report(table.where("turn < 0")).collect() == []


def _brute_clusters(rows: list[tuple[int, list[float]]], clusters: int, rounds: int) -> dict:
    vectors = {i: [int(np.floor(64 * x)) for x in v] for i, v in rows}
    first = sorted(vectors, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:clusters]
    centroids = [vectors[i] for i in first]

    def assign():
        return {
            i: min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centroids))
            for i, v in vectors.items()
        }

    for _ in range(rounds):
        found = assign()
        for n in range(len(centroids)):
            members = [vectors[i] for i in vectors if found[i][1] == n]
            if members:
                centroids[n] = [sum(column) // len(members) for column in zip(*members, strict=True)]
    return {i: (n, d, hashlib.sha256(",".join(map(str, centroids[n])).encode()).hexdigest()) for i, (d, n) in assign().items()}


@pytest.mark.parametrize("n_vectors", [1, 3, 400])
def test_clusters_equal_brute_force(spark, n_vectors):
    draw = np.random.default_rng(1)
    # Coarse steps make many equal distances.
    points = np.round(draw.normal(size=(n_vectors, 8)) * draw.choice([0.05, 0.5], size=(n_vectors, 1)), 1)
    rows = [(i, point) for i, point in enumerate(points.tolist())]
    odd = [(900, None), (901, [1.0] * 7), (902, [1.0] * 7 + [None]), (903, [float("nan")] * 8), (904, [float("inf")] * 8)]
    table = spark.createDataFrame([(*r, 1, 0.5) for r in rows + odd], "vec_id long, embedding array<float>, cluster int, rest double")
    options = {"clusters": 6, "components": 8, "leading": 3}
    result = cluster_vectors(table, **options).collect()
    wanted = _brute_clusters(rows, 6, 3)
    assert {r["vec_id"]: (r["cluster"], r["distance"], r["centroid_sha256"]) for r in result} == wanted
    assert {r["inertia"] for r in result} == {sum(d for _, d, _ in wanted.values())}
    for r in result:
        assert r["cluster_inertia"] == sum(d for n, d, _ in wanted.values() if n == r["cluster"])


def test_clusters_of_odd_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    same = spark.createDataFrame([(1, [0.5, 3e38])] * 9 + [(None, [0.5, -3e38])], schema)
    result = cluster_vectors(same, clusters=3, components=2, leading=1).collect()
    assert len(result) == 10 and {r["inertia"] for r in result} == {0}
    assert cluster_vectors(same.where("vec_id < 0"), components=2, leading=1).collect() == []


def test_pieces_equal_library(spark, make_documents, odd_texts):
    texts = odd_texts | dict(enumerate([
        " ", "   lead", "end  ", "a  b   c", "▁marked ▁▁ x", "\n a\tb\r\n", "<s> </s> <unk> <0x41>",
        "nul\x00l", "ﬁ ½ é", "x" * 5000, " " * 3000 + "x",
    ], 100))
    library = SentencePieceProcessor(model_file=default_model())
    rows = decode_pieces(encode_pieces(make_documents(texts), default_model()), default_model()).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r["doc_id"]] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids
        assert r["text"] == library.decode(ids)
    repeated = make_documents([(1, "same"), (1, "same"), (None, None)])
    assert encode_pieces(repeated, default_model()).count() == 3
    assert encode_pieces(repeated.where("doc_id < 0"), default_model()).collect() == []


def test_few_known_words_change_nothing(odd_texts):
    small, large = PieceEncoder(default_model(), known_words=20), PieceEncoder(default_model())
    for text in odd_texts.values():
        assert small.encode([text]) == large.encode([text])
