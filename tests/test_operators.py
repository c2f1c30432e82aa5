"""Operators checked against brute-force versions on small made-up rows."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from creditlens.operators import evaluation as ev
from creditlens.operators import sampling


def _brute_auc(rows):
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_auc_equals_pair_count_with_ties(spark, seed):
    rnd = random.Random(seed)
    # Made-up labels and heavily tied scores (few distinct values), in three groups.
    rows = [(g, rnd.randint(0, 1), rnd.choice([0.1, 0.2, 0.2, 0.5, 0.9])) for g in "abc" for _ in range(60)]
    rows.append(("d", 1, 0.3))  # a group with one class only: AUC is null
    df = spark.createDataFrame(rows, "g string, y int, s double")
    got = {r["g"]: r["auc"] for r in ev.roc_auc(df, "y", "s", ["g"]).collect()}
    for g in "abcd":
        want = _brute_auc([(y, s) for gg, y, s in rows if gg == g])
        assert (got[g] is None) == (want is None)
        if want is not None:
            assert got[g] == pytest.approx(want, abs=1e-12)


def test_threshold_half_is_class_zero(spark):
    df = spark.createDataFrame([(0.5,), (0.5000001,), (0.0,), (1.0,)], "s double")
    got = [r[0] for r in df.select(ev.predict_at_threshold(F.col("s"))).collect()]
    assert got == [0, 1, 0, 1]


def test_stratified_split_quotas_and_determinism(spark):
    # Made-up ids with an unbalanced label, one id per row.
    rows = [(i, 1 if i % 13 == 0 else 0) for i in range(1, 2001)]
    df = spark.createDataFrame(rows, "k bigint, y int")
    a = sampling.stratified_split(df, "k", "y", seed=42)
    b = sampling.stratified_split(df.repartition(7).orderBy(F.rand(5)), "k", "y", seed=42)
    got = {(r["split"], r["y"]): r["n"] for r in a.groupBy("split", "y").agg(F.count("*").alias("n")).collect()}
    n, n1 = 2000, sum(y for _, y in rows)
    held = -(-n * 3 // 10)
    held_q = sampling.largest_remainder_quotas({0: n - n1, 1: n1}, held)
    test_q = sampling.largest_remainder_quotas(held_q, -(-held // 2))
    for y in (0, 1):
        assert got[("test", y)] == test_q[y]
        assert got[("valid", y)] == held_q[y] - test_q[y]
    assert sum(got.values()) == n
    left = {r["k"]: r["split"] for r in a.collect()}
    right = {r["k"]: r["split"] for r in b.collect()}
    assert left == right


def test_largest_remainder_ties_go_to_smaller_label():
    assert sampling.largest_remainder_quotas({0: 1, 1: 1}, 1) == {0: 1, 1: 0}
    assert sampling.largest_remainder_quotas({0: 5, 1: 5}, 3) == {0: 2, 1: 1}


def test_holdout_size_is_exact(spark):
    df = spark.createDataFrame([(i,) for i in range(101)], "k bigint")
    out = sampling.holdout_split(df, "k", seed=42)
    assert out.where("inner_split = 'holdout'").count() == 16  # ceil(0.15 * 101)


def test_split_does_not_depend_on_the_number_of_buckets(spark):
    from pyspark.sql import functions as F

    from creditlens.operators.prefix import exact_rank

    rows = spark.range(3000).withColumn("h", F.xxhash64("id")).withColumn("label", F.col("id") % 2)
    ranks = [
        {r["id"]: r["rank"] for r in exact_rank(rows, ["label"], "h", ["id"], n).collect()} for n in (1, 2, 64)
    ]
    assert ranks[0] == ranks[1] == ranks[2]


def test_ks_threshold_is_the_greatest_of_equal_gaps(spark):
    from creditlens.operators.evaluation import ks_statistic

    # tpr - fpr is 1/3 - 0 at 0.9, 2/3 - 0 at 0.35, and 1 - 1/3 at 0.2.
    rows = [(1, 0.9), (1, 0.35), (0, 0.3), (1, 0.2), (0, 0.1), (0, 0.05)]
    found = ks_statistic(spark.createDataFrame(rows, "label int, score double"), "label", "score").first()
    assert (round(found["ks"], 9), found["ks_threshold"]) == (round(2 / 3, 9), 0.35)


def test_score_bins_compare_with_the_edges(spark):
    from pyspark.sql import functions as F

    from creditlens.plans.scores import score_bin

    wanted = {0.0: 0, 0.29999999999: 2, 0.3: 3, 0.7: 7, 0.95: 9, 1.0: 9}
    rows = spark.createDataFrame([(s,) for s in wanted], "s double").select("s", score_bin(F.col("s")).alias("bin"))
    assert {r["s"]: r["bin"] for r in rows.collect()} == wanted


@pytest.mark.parametrize("parts", [[], ["g"]])
@pytest.mark.parametrize("n_buckets", [1, 2, 3, 10, 50])
def test_quantile_buckets_count_boundaries_below(spark, parts, n_buckets):
    """Buckets found run by run equal those of a comparison with every boundary."""
    from creditlens.operators.prefix import quantile_bucket

    rnd = random.Random(n_buckets)
    # Made-up values with many ties, a group of one value, and a group without any.
    rows = [(g, float(rnd.choice([rnd.randint(0, 5), rnd.randint(0, 500)]))) for g in "ab" for _ in range(300)]
    rows += [("c", 7.0), ("d", None), ("a", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [i / n_buckets for i in range(1, n_buckets)]
    bounds = {}
    if probs:
        quantiles = F.percentile_approx("v", probs, 10_000).alias("bounds")
        bounds = {r["g"] if parts else None: r["bounds"] for r in df.groupBy(*parts).agg(quantiles).collect()}
    for r in quantile_bucket(df, parts, "v", n_buckets, "bucket").collect():
        own = bounds.get(r["g"] if parts else None) if probs else []
        if r["v"] is not None:
            assert r["bucket"] == sum(x < r["v"] for x in own)
        elif own:
            assert r["bucket"] == 0
