"""Calibration, comparison and stability of model runs, and overlapping intervals, against brute force."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import statistics

import numpy as np
import pytest

from creditlens.operators.calibration import calibrate, isotonic_blocks
from creditlens.operators.evaluation import auc_difference
from creditlens.operators.information import information_values
from creditlens.operators.intervals import peak_overlap
from creditlens.plans import scores as score_jobs


def _isotonic(rows: list[tuple[float, int]]) -> dict[float, float]:
    """Greatest of the least means over all ranges around each score."""
    points = sorted({s for s, _ in rows})

    def mean(low, high):
        return statistics.fmean(y for s, y in rows if low <= s <= high)

    return {s: max(min(mean(a, b) for b in points if b >= s) for a in points if a <= s) for s in points}


@pytest.mark.parametrize("scores_per_range", [3, 1000])
def test_calibration_equals_brute_force(spark, scores_per_range):
    draw = random.Random(5)
    valid = [("r1", s, int(draw.random() < s)) for s in (round(draw.uniform(0.1, 0.9), 2) for _ in range(90))]
    valid += [("r2", 0.5, 1)]
    blocks = isotonic_blocks(
        spark.createDataFrame(valid, "run string, score double, label int"), "run", "label", "score", scores_per_range
    )
    asked = [(run, i / 200) for run in ("r1", "r2", "r3") for i in range(201)]
    result = calibrate(spark.createDataFrame(asked, "run string, score double"), blocks, "run", "score", "p").collect()
    fitted = _isotonic([(s, y) for run, s, y in valid if run == "r1"])
    known = sorted(fitted)
    for run, score, p in result:
        if run == "r1":
            assert p == pytest.approx(np.interp(score, known, [fitted[s] for s in known]), abs=1e-12)
    assert {p for run, _, p in result if run == "r2"} == {1.0}
    assert {p for run, _, p in result if run == "r3"} == {None}
    ordered = [p for _, _, p in sorted(r for r in result if r[0] == "r1")]
    assert ordered == sorted(ordered)


def test_auc_difference_equals_pair_count(spark):
    draw = random.Random(2)
    groups = {"many": 40, "same": 30, "one default": 9, "no default": 5}
    rows = []
    for group, size in groups.items():
        for i in range(size):
            label = int(i == 0) if group == "one default" else int(group != "no default" and i % 3 == 0)
            score = draw.randrange(8) / 8
            rows.append((group, label, score, score if group == "same" else draw.randrange(8) / 8))
    table = spark.createDataFrame(rows, "g string, y int, s double, t double")
    found = {r["g"]: r for r in auc_difference(table, "g", "y", "s", "t").collect()}

    def outranks(a, b):
        return 1.0 if a > b else 0.5 if a == b else 0.0

    for group in groups:
        own = [r for r in rows if r[0] == group]
        pos, neg = [r for r in own if r[1]], [r for r in own if not r[1]]
        assert (found[group]["n"], found[group]["n_pos"]) == (len(own), len(pos))
        if not pos:
            assert (found[group]["auc"], found[group]["gain"], found[group]["std_error"]) == (None, None, None)
            continue
        pairs = {(i, j): outranks(p[2], n[2]) - outranks(p[3], n[3]) for (i, p), (j, n) in itertools.product(enumerate(pos), enumerate(neg))}
        assert found[group]["auc"] == pytest.approx(statistics.fmean(outranks(p[2], n[2]) for p in pos for n in neg))
        assert found[group]["gain"] == pytest.approx(statistics.fmean(pairs.values()), abs=1e-12)
        if len(pos) == 1:
            assert found[group]["std_error"] is None
            continue
        a = [statistics.fmean(pairs[i, j] for j in range(len(neg))) for i in range(len(pos))]
        b = [statistics.fmean(pairs[i, j] for i in range(len(pos))) for j in range(len(neg))]
        error = (statistics.variance(a) / len(a) + statistics.variance(b) / len(b)) ** 0.5
        assert found[group]["std_error"] == pytest.approx(error, abs=1e-12)


def test_a_run_without_valid_scores_keeps_its_row(spark):
    runs = [("a", 1, 0.15), ("a", 2, 0.25), ("b", 1, None), ("b", 2, 1.5), ("c", 1, 0.15), ("c", 2, 0.95)]
    rows = [(i, run, "test", score, dt.datetime(2026, 1, 1 + "abc".index(run))) for run, i, score in runs]
    scores = spark.createDataFrame(rows, "SK_ID_CURR long, RUN_ID string, SPLIT string, SCORE double, SCORED_AT timestamp")
    valid = scores.where("SCORE between 0 and 1")
    binned = valid.withColumn("bin", score_jobs.score_bin(valid.SCORE))
    found = score_jobs.stability_index(scores, score_jobs._run_histograms(binned)).collect()
    assert sorted(map(tuple, found)) == [("b", "a", 0, 2, 0.0, 10), ("c", "b", 2, 0, 0.0, 10)]
    labelled = valid.withColumn("TARGET", valid.SK_ID_CURR.cast("int") - 1)
    gains = sorted(map(tuple, score_jobs.auc_gain(scores, labelled).collect()))
    assert gains == [(run, before, 0, 0, *[None] * 5) for run, before in (("b", "a"), ("c", "b"))]


def test_overlap_equals_a_count_of_every_day(spark):
    draw = random.Random(8)
    rows = [(key, start := draw.randrange(-30, 1), start + draw.randrange(-2, 12), float(draw.randrange(9)))
            for key in "abc" for _ in range(25)]
    # One key holds most intervals, one has only an interval that is never open.
    rows += [("hot", -5, 0, 1.0)] * 3000 + [("never", 0, -1, 5.0)]
    table = spark.createDataFrame(rows, "k string, start long, end long, amount double").repartition(6)
    found = {r["k"]: tuple(r)[1:] for r in peak_overlap(table, "k").collect()}
    assert found.pop("hot") == (3000, -5, 3000.0, 3000)
    assert set(found) == set("abc")
    for key, result in found.items():
        open_on = {d: [a for k, s, e, a in rows if k == key and s <= d <= e] for d in range(-30, 15)}
        most = max(map(len, open_on.values()))
        first = min(d for d, amounts in open_on.items() if len(amounts) == most)
        assert result == (most, first, max(map(sum, open_on.values())), len(open_on[0]))


def test_information_depends_on_the_order_of_values_only(spark):
    draw = random.Random(6)
    rows = []
    for _ in range(300):
        x, y = draw.randrange(40) / 7, draw.random()
        rows.append((int(x / 6 > y), x, 2.0**x, float("nan") if y > 0.9 else -x, "odd" if int(x) % 2 else None))
    table = spark.createDataFrame(rows, "y int, a double, grown double, turned double, t string")
    found = {r["column_name"]: r for r in information_values(table, "y", ["a", "grown", "turned"], ["t"]).collect()}
    assert found["a"]["information_value"] == pytest.approx(found["grown"]["information_value"], abs=1e-12)
    assert found["turned"]["n_missing"] == sum(np.isnan(r[3]) for r in rows)
    assert (found["t"]["n_bins"], sorted(r["rank"] for r in found.values())) == (2, [1, 2, 3, 4])
    bins = {}
    for y, x, *_ in rows:
        key = 10 * sum(r[1] < x for r in rows) // len(rows)
        bins.setdefault(key, [0.5, 0.5])[y] += 1
    n = [sum(r[0] == y for r in rows) for y in (0, 1)]
    wanted = sum((g / n[0] - d / n[1]) * np.log(g / n[0] / (d / n[1])) for g, d in bins.values())
    assert found["a"]["information_value"] == pytest.approx(wanted, abs=1e-12)
