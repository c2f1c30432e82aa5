"""Population stability against a brute-force computation on small made-up rows,
and the feature and delivery drift jobs on the smallest tables."""

from __future__ import annotations

import math

import pytest

from creditlens.operators.drift import category_population_stability, population_stability
from creditlens.plans.drift import (
    delivery_category_drift,
    delivery_feature_drift,
    feature_drift_by_split,
)

NAN = float("nan")
INF = float("inf")

# Made-up rows: ties, nulls, NaN, an infinite value, a constant column, a
# column with no base values, and test values beyond the training range.
ROWS = [
    ("train", 1.0, 5.0, None, True),
    ("train", 1.0, 5.0, None, False),
    ("train", 2.0, 5.0, None, True),
    ("train", 3.0, 5.0, None, True),
    ("train", None, 5.0, None, False),
    ("train", NAN, 5.0, None, True),
    ("train", 4.0, 5.0, None, False),
    ("train", 4.0, 5.0, None, True),
    ("train", 7.0, 5.0, None, True),
    ("train", INF, 5.0, None, False),
    ("train", 9.0, 5.0, None, True),
    ("train", 10.0, 5.0, None, True),
    ("valid", 1.0, 5.0, 1.0, True),
    ("valid", 2.0, 5.0, 2.0, True),
    ("valid", 2.0, 5.0, None, False),
    ("valid", None, 5.0, 3.0, True),
    ("valid", 8.0, 5.0, 4.0, True),
    ("test", 50.0, 5.0, 1.0, False),
    ("test", 60.0, 5.0, 1.0, False),
    ("test", -3.0, 6.0, None, False),
    ("test", 4.0, 5.0, 2.0, True),
]
SCHEMA = "part string, x double, c double, y double, b boolean"
COLUMNS = ["x", "c", "y", "b"]


def _missing(v):
    return v is None or (isinstance(v, float) and math.isnan(v))


def index_of(a, e, n_rows, n_base):
    """Index from the shares of both sides; a bin that one side never fills has half a row there."""
    if not n_base:
        return 0.0
    pairs = [(a.get(k, 0.5 / n_rows), e.get(k, 0.5 / n_base)) for k in a.keys() | e.keys()]
    return sum((x - y) * math.log(x / y) for x, y in pairs)


def brute_force(rows, columns, base, n_bins):
    """Stability index per (column, group) by direct counting."""
    groups = sorted({r[0] for r in rows})
    out = {}
    for j, name in enumerate(columns, start=1):
        vals = {g: [None if _missing(r[j]) else float(r[j]) for r in rows if r[0] == g] for g in groups}
        present = sorted(v for v in vals[base] if v is not None)
        n = len(present)
        edges = [present[max(math.ceil((i / n_bins) * n), 1) - 1] for i in range(1, n_bins)] if n else []

        def bin_of(v):
            return -1 if v is None else sum(1 for e in edges if v > e)

        def shares(g):
            counts = {}
            for v in vals[g]:
                counts[bin_of(v)] = counts.get(bin_of(v), 0) + 1
            return {k: c / len(vals[g]) for k, c in counts.items()}

        e_shares = shares(base)
        for g in groups:
            if g == base:
                continue
            a_shares = shares(g)
            both = [k for k in a_shares if k in e_shares]
            psi = index_of(a_shares, e_shares, len(vals[g]), len(vals[base]))
            out[(name, g)] = (len(vals[base]), len(vals[g]), len(both), psi)
    return out


@pytest.mark.parametrize("n_bins", [2, 4, 10])
def test_population_stability_matches_brute_force(spark, n_bins):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {
        (r["column"], r["part"]): (r["n_base"], r["n_rows"], r["n_bins_compared"], r["psi"])
        for r in population_stability(df, COLUMNS, "part", "train", n_bins=n_bins).collect()
    }
    want = brute_force(ROWS, COLUMNS, "train", n_bins)
    assert set(got) == set(want)
    for key, (nb, nr, nc, psi) in want.items():
        g = got[key]
        assert g[:3] == (nb, nr, nc), key
        assert abs(g[3] - psi) < 1e-12, key


def test_identical_groups_are_stable(spark):
    rows = [(p, float(v)) for p in ("train", "valid") for v in range(100)]
    df = spark.createDataFrame(rows, "part string, x double")
    (r,) = population_stability(df, ["x"], "part", "train").collect()
    assert r["psi"] == 0.0 and r["drift"] == "stable" and r["n_bins_compared"] == 10


def test_shifted_group_is_major(spark):
    rows = [("train", float(v)) for v in range(100)] + [("test", float(v) + 80) for v in range(100)]
    df = spark.createDataFrame(rows, "part string, x double")
    (r,) = population_stability(df, ["x"], "part", "train").collect()
    assert r["drift"] == "major" and r["psi"] > 0.25


def test_feature_drift_by_split(spark, data_dir):
    df = feature_drift_by_split(spark, data_dir)
    rows = df.collect()
    assert df.columns == ["feature", "split", "n_train", "n_rows", "n_bins_compared", "psi", "drift"]
    assert {r["split"] for r in rows} == {"valid", "test"}
    features = {r["feature"] for r in rows}
    assert "TARGET" not in features and "SK_ID_CURR" not in features
    assert len(rows) == 2 * len(features)
    assert all(r["psi"] >= 0.0 and r["n_train"] > r["n_rows"] > 0 for r in rows)


def test_feature_drift_on_odd_tables(spark, odd_dir):
    rows = feature_drift_by_split(spark, odd_dir).collect()
    assert rows and {r["split"] for r in rows} == {"valid", "test"}
    assert all(r["psi"] >= 0.0 and r["drift"] in ("stable", "moderate", "major") for r in rows)


@pytest.mark.parametrize("n_bins", [2, 4, 10])
def test_approximate_edges_match_brute_force_on_small_input(spark, n_bins):
    # Far fewer rows than the accuracy: the approximate percentiles are exact here.
    from creditlens.operators.drift import approx_population_stability

    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {
        (r["column"], r["part"]): (r["n_base"], r["n_rows"], r["n_bins_compared"], r["psi"])
        for r in approx_population_stability(df, COLUMNS, "part", "train", n_bins=n_bins).collect()
    }
    want = brute_force(ROWS, COLUMNS, "train", n_bins)
    assert set(got) == set(want)
    for key, (nb, nr, nc, psi) in want.items():
        assert got[key][:3] == (nb, nr, nc), key
        assert abs(got[key][3] - psi) < 1e-12, key


def test_delivery_feature_drift_on_odd_tables(spark, odd_dir):
    rows = delivery_feature_drift(spark, odd_dir).collect()
    assert all(r["psi"] >= 0.0 and r["n_rows"] > 0 and r["drift"] in ("stable", "moderate", "major") for r in rows)


def category_brute_force(rows, columns, base):
    """Stability index per (column, group) of text columns, one bin per value."""
    groups = sorted({r[0] for r in rows})
    out = {}
    for j, name in enumerate(columns, start=1):
        def shares(g):
            vals = [r[j] for r in rows if r[0] == g]
            return {v: vals.count(v) / len(vals) for v in set(vals)}, len(vals)

        e_shares, n_base = shares(base)
        for g in groups:
            if g == base:
                continue
            a_shares, n_rows = shares(g)
            both = [k for k in a_shares if k in e_shares]
            unmatched = round(sum(a_shares[k] for k in a_shares if k not in e_shares) * n_rows)
            psi = index_of(a_shares, e_shares, n_rows, n_base)
            out[(name, g)] = (n_base, n_rows, len(both), unmatched, psi)
    return out


# Made-up rows: a missing value on both sides, a category only the base has,
# one only a compared group has, and a column the base never fills.
CATEGORY_ROWS = [
    ("base", "a", None),
    ("base", "a", None),
    ("base", "b", None),
    ("base", None, None),
    ("base", "c", None),
    ("new", "a", "x"),
    ("new", None, "x"),
    ("new", "z", None),
    ("same", "a", None),
    ("same", "a", None),
    ("same", "b", None),
    ("same", None, None),
    ("same", "c", None),
]


def test_category_stability_matches_brute_force(spark):
    df = spark.createDataFrame(CATEGORY_ROWS, "part string, k string, m string")
    got = {
        (r["column"], r["part"]): (r["n_base"], r["n_rows"], r["n_bins_compared"], r["n_unmatched"], r["psi"])
        for r in category_population_stability(df, ["k", "m"], "part", "base").collect()
    }
    want = category_brute_force(CATEGORY_ROWS, ["k", "m"], "base")
    assert set(got) == set(want)
    for key, (nb, nr, nc, nu, psi) in want.items():
        assert got[key][:4] == (nb, nr, nc, nu), key
        assert abs(got[key][4] - psi) < 1e-12, key
    assert got[("k", "same")][4] == 0.0
    assert got[("k", "new")][3] == 1 and got[("m", "new")][3] == 2


def test_delivery_category_drift_on_odd_tables(spark, odd_dir):
    rows = delivery_category_drift(spark, odd_dir).collect()
    assert all(r["psi"] >= 0.0 and r["n_rows"] > 0 and r["drift"] in ("stable", "moderate", "major") for r in rows)


def test_a_feed_of_new_values_only_is_major(spark):
    rows = [("base", "a")] * 50 + [("base", None)] * 50 + [("new", "b")] * 20
    r = category_population_stability(spark.createDataFrame(rows, "part string, c string"), ["c"], "part", "base").first()
    assert (r["n_unmatched"], r["n_bins_compared"], r["drift"]) == (20, 0, "major") and r["psi"] > 5
