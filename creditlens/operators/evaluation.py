"""Evaluation of label/score tables: exact AUC, ROC points, KS and confusion cells.

Every metric first reduces the scored rows to one row per (group, distinct
score) holding the positive and negative counts, so a heavily tied score or a
large group costs one partial aggregate, not a sort of all its rows.  Running
counts over scores use the bucketed totals of :mod:`creditlens.operators.prefix`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.operators.prefix import bucket_count, quantile_bucket, running_totals

POS = "n_pos_at"
NEG = "n_neg_at"


def predict_at_threshold(score: Column, threshold: float = 0.5) -> Column:
    """0/1 class from a score: above the threshold is 1, the threshold itself is 0."""
    return F.when(score > F.lit(threshold), F.lit(1)).otherwise(F.lit(0)).cast("int")


def score_counts(
    df: DataFrame, label_col: str, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """One row per group and distinct score: positives and negatives at that score."""
    label = F.col(label_col)
    return df.groupBy(*by, score_col).agg(
        F.count_if(label == 1).alias(POS),
        F.count_if(label == 0).alias(NEG),
    )


def _cumulative(counts: DataFrame, score_col: str, by: Sequence[str], extra=()) -> DataFrame:
    """Inclusive ascending running sums of positives and negatives (and ``extra``)."""
    n_distinct = counts.count()
    n_buckets = bucket_count(n_distinct)
    bucketed = quantile_bucket(counts, by, score_col, n_buckets, bucket_col="__sbucket")
    return running_totals(
        bucketed, by, [score_col], [POS, NEG, *extra], "__sbucket", prefix="cum_"
    )


def roc_auc(df: DataFrame, label_col: str, score_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Exact ROC AUC per group; tied (positive, negative) pairs count half.

    Returns ``*by, n_pos, n_neg, auc``; auc is null when a class is absent.
    """
    return auc_from_counts(score_counts(df, label_col, score_col, by), score_col, by)


def auc_from_counts(counts: DataFrame, score_col: str, by: Sequence[str] = ()) -> DataFrame:
    """AUC from per-score counts: sum of pos x (negatives below + half the tied) / (P x N)."""
    cum = _cumulative(counts, score_col, by)
    neg_below = F.col(f"cum_{NEG}") - F.col(NEG)
    contrib = F.col(POS).cast("double") * (neg_below.cast("double") + F.col(NEG) / F.lit(2.0))
    agg = cum.groupBy(*by).agg(
        F.sum(POS).cast("long").alias("n_pos"),
        F.sum(NEG).cast("long").alias("n_neg"),
        F.sum(contrib).alias("__pairs"),
    )
    auc = F.when(
        (F.col("n_pos") > 0) & (F.col("n_neg") > 0),
        F.col("__pairs") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double")),
    )
    return agg.select(*by, "n_pos", "n_neg", auc.alias("auc"))


def _with_totals(cum: DataFrame, by: Sequence[str]) -> DataFrame:
    """Attach each group's total positives and negatives (a small per-group table)."""
    totals = cum.groupBy(*by).agg(
        F.sum(POS).cast("long").alias("__P"), F.sum(NEG).cast("long").alias("__N")
    )
    if by:
        return cum.join(totals, list(by), "inner")
    row = totals.first()
    return cum.withColumn("__P", F.lit(row["__P"] or 0).cast("long")).withColumn(
        "__N", F.lit(row["__N"] or 0).cast("long")
    )


def roc_points(df: DataFrame, label_col: str, score_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Every distinct score s with fp, tp = negatives / positives scoring >= s."""
    counts = score_counts(df, label_col, score_col, by).withColumn("__one", F.lit(1))
    cum = _with_totals(_cumulative(counts, score_col, by, extra=["__one"]), by)
    return cum.select(
        *by,
        F.col(score_col).alias("threshold"),
        (F.col("__N") - (F.col(f"cum_{NEG}") - F.col(NEG))).cast("long").alias("fp"),
        (F.col("__P") - (F.col(f"cum_{POS}") - F.col(POS))).cast("long").alias("tp"),
        F.col("cum___one").cast("long").alias("__rank"),
        F.col("__P"),
        F.col("__N"),
    )


def roc_curve(df: DataFrame, label_col: str, score_col: str, by: Sequence[str] = ()) -> DataFrame:
    """ROC curve per group: distinct scores descending, collinear inner points dropped.

    A point other than the first and last is dropped when both fp and tp have a
    zero second difference with its neighbours; a first point (+inf, 0, 0) is
    added.  fpr and tpr are null when the group has no negatives / positives.
    """
    pts = roc_points(df, label_col, score_col, by)
    keys = list(by)
    prev = pts.select(*keys, (F.col("__rank") - 1).alias("__rank"),
                      F.col("fp").alias("__fp_hi"), F.col("tp").alias("__tp_hi"))
    nxt = pts.select(*keys, (F.col("__rank") + 1).alias("__rank"),
                     F.col("fp").alias("__fp_lo"), F.col("tp").alias("__tp_lo"))
    joined = pts.join(prev, [*keys, "__rank"], "left").join(nxt, [*keys, "__rank"], "left")
    inner = F.col("__fp_hi").isNotNull() & F.col("__fp_lo").isNotNull()
    flat = (
        (F.col("__fp_hi") - 2 * F.col("fp") + F.col("__fp_lo") == 0)
        & (F.col("__tp_hi") - 2 * F.col("tp") + F.col("__tp_lo") == 0)
    )
    kept = joined.where(~(inner & flat)).select(*keys, "threshold", "fp", "tp", "__P", "__N")
    first = pts.groupBy(*keys).agg(F.first("__P").alias("__P"), F.first("__N").alias("__N")).select(
        *keys,
        F.lit(float("inf")).alias("threshold"),
        F.lit(0).cast("long").alias("fp"),
        F.lit(0).cast("long").alias("tp"),
        "__P",
        "__N",
    )
    allpts = kept.unionByName(first)
    return allpts.select(
        *keys,
        F.col("threshold").cast("double").alias("threshold"),
        "fp",
        "tp",
        F.when(F.col("__N") > 0, F.col("fp") / F.col("__N")).alias("fpr"),
        F.when(F.col("__P") > 0, F.col("tp") / F.col("__P")).alias("tpr"),
    )


def ks_statistic(df: DataFrame, label_col: str, score_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Kolmogorov-Smirnov separation: max over distinct thresholds of tpr - fpr.

    ks is 0 when no threshold gives a positive gap; ks_threshold is the greatest
    threshold reaching ks (null when ks is 0).  Both are null when a class is absent.
    """
    pts = roc_points(df, label_col, score_col, by)
    gap = F.col("tp") / F.col("__P") - F.col("fp") / F.col("__N")
    valid = (F.col("__P") > 0) & (F.col("__N") > 0)
    # Whole numbers compare exactly, so equal gaps are ties and the greatest threshold wins.
    tp, fp, pos, neg = (F.col(c).cast("decimal(19,0)") for c in ("tp", "fp", "__P", "__N"))
    scored = pts.withColumn("__gap", F.when(valid, gap)).withColumn("__exact", F.when(valid, tp * neg - fp * pos))
    agg = scored.groupBy(*by).agg(
        F.first("__P").alias("n_pos"),
        F.first("__N").alias("n_neg"),
        F.max(F.struct("__exact", "threshold", "__gap")).alias("__best"),
    )
    best_gap = F.col("__best.__gap")
    ks = F.when(F.col("n_pos") > 0, F.when(F.col("n_neg") > 0, F.greatest(best_gap, F.lit(0.0))))
    thr = F.when(best_gap > 0, F.col("__best.threshold"))
    return agg.select(
        *by,
        F.col("n_pos").cast("long").alias("n_pos"),
        F.col("n_neg").cast("long").alias("n_neg"),
        ks.alias("ks"),
        F.when(F.col("n_pos") > 0, F.when(F.col("n_neg") > 0, thr)).alias("ks_threshold"),
    )


def confusion_counts(
    df: DataFrame, label_col: str, prediction_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """One row per group: n, tn, fp, fn, tp and misclassified rows."""
    y = F.col(label_col)
    p = F.col(prediction_col)
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
    )


def confusion_cells(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Long form of :func:`confusion_counts`: all four (actual, predicted) cells per group."""
    cells = "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) as (actual, predicted, n)"
    return counts.select(*by, F.expr(cells)).select(
        *by,
        F.col("actual").cast("int"),
        F.col("predicted").cast("int"),
        F.col("n").cast("long"),
    )


def normalised_cells(counts: DataFrame, by: Sequence[str], over: str) -> DataFrame:
    """Confusion cells divided by their actual-class (``over='actual'``) or
    predicted-class (``over='predicted'``) totals; null where the total is 0."""
    if over == "actual":
        t00, t01, t10, t11 = "tn + fp", "tn + fp", "fn + tp", "fn + tp"
    elif over == "predicted":
        t00, t01, t10, t11 = "tn + fn", "fp + tp", "tn + fn", "fp + tp"
    else:
        raise ValueError("over must be 'actual' or 'predicted'")
    cells = (
        f"stack(4, 0, 0, tn, {t00}, 0, 1, fp, {t01}, 1, 0, fn, {t10}, 1, 1, tp, {t11})"
        " as (actual, predicted, n, total)"
    )
    return counts.select(*by, F.expr(cells)).select(
        *by,
        F.col("actual").cast("int"),
        F.col("predicted").cast("int"),
        F.col("n").cast("long"),
        F.when(F.col("total") > 0, F.col("n") / F.col("total")).alias("value"),
    )


def misclassified_pct(counts: DataFrame) -> Column:
    """Percent of rows whose prediction differs from the label."""
    return F.lit(100.0) * (F.col("fp") + F.col("fn")) / F.col("n")


def _places(pairs: DataFrame, group: str, label: str, score: str) -> DataFrame:
    """Per group and score: the share of the other label's rows that each label outranks there.

    For a positive row these are the negatives scored below it, for a negative row
    the positives scored above it; ties count half.
    """
    totals = _with_totals(_cumulative(score_counts(pairs, label, score, [group]), score, [group]), [group])
    below = (F.col(f"cum_{NEG}") - F.col(NEG) / 2) / F.col("__N")
    above = (F.col("__P") - F.col(f"cum_{POS}") + F.col(POS) / 2) / F.col("__P")
    return totals.select(
        group, score,
        F.explode(F.array(
            F.struct(F.lit(1).alias(label), F.when(F.col("__N") > 0, below).alias("share")),
            F.struct(F.lit(0).alias(label), F.when(F.col("__P") > 0, above).alias("share")),
        )).alias("place"),
    ).select(group, score, f"place.{label}", F.col("place.share").alias(f"{score}_share"))


def auc_difference(pairs: DataFrame, group: str, label: str, score: str, other: str) -> DataFrame:
    """AUC of two scores of the same rows, their difference and its standard error.

    A row's place is the share of the other label's rows that it outranks.  A score's
    AUC is the mean place; the error of the difference follows from how much the
    places under the two scores differ from row to row, within each label.

    Returns group, n, n_pos, auc, other_auc, gain and std_error.  The first two
    figures are null if a label is absent, the error if one has under two rows.
    Rows are counted per pair of scores before places are looked up.
    """
    counted = pairs.groupBy(group, label, score, other).agg(F.count("*").alias("n"))
    placed = counted.join(_places(pairs, group, label, score), [group, label, score]).join(
        _places(pairs, group, label, other), [group, label, other]
    )
    times, change = F.col("n"), F.col(f"{score}_share") - F.col(f"{other}_share")
    means = placed.groupBy(group, label).agg(
        F.sum("n").alias("rows"), (F.sum(times * F.col(f"{score}_share")) / F.sum("n")).alias("auc"),
        (F.sum(times * F.col(f"{other}_share")) / F.sum("n")).alias("other_auc"),
        (F.sum(times * change) / F.sum("n")).alias("mean_change"),
    )
    spread = placed.join(F.broadcast(means), [group, label]).groupBy(group, label).agg(
        F.first("rows").alias("rows"), F.first("auc").alias("auc"), F.first("other_auc").alias("other_auc"),
        F.sum(times * (change - F.col("mean_change")) ** 2).alias("squares"),
    )
    own_part = F.when(F.col("rows") > 1, F.col("squares") / (F.col("rows") - 1) / F.col("rows"))
    positive = F.col(label) == 1
    return spread.groupBy(group).agg(
        F.sum("rows").alias("n"), F.coalesce(F.sum(F.when(positive, F.col("rows"))), F.lit(0)).alias("n_pos"),
        F.max(F.when(positive, F.col("auc"))).alias("auc"), F.max(F.when(positive, F.col("other_auc"))).alias("other_auc"),
        F.when(F.count(own_part) == 2, F.sqrt(F.sum(own_part))).alias("std_error"),
    ).withColumn("gain", F.col("auc") - F.col("other_auc"))
