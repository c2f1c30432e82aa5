"""Jobs over the score table: predictions, exact AUC, ROC, KS, calibration,
stability, delays and integrity checks of model runs.

A score row is identified by (SK_ID_CURR, RUN_ID); repeated rows are exact
copies and count once.  "Scored rows" are the distinct rows with a non-null
score whose application exists, labelled with that application's TARGET.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.operators import evaluation as ev
from creditlens.operators.calibration import calibrate, isotonic_blocks
from creditlens.operators.prefix import quantile_bucket
from creditlens.operators.quantiles import exact_percentiles
from creditlens.sources.tables import load_application, load_model_scores

SCORE_KEY = ["SK_ID_CURR", "RUN_ID"]
RUN_SPLIT = ["RUN_ID", "SPLIT"]
LATE_SECONDS = 24 * 3600


def distinct_scores(scores: DataFrame) -> DataFrame:
    """One row per (SK_ID_CURR, RUN_ID).

    Rows sharing that key are exact copies, so a whole-row ``distinct`` gives
    the same rows as de-duplicating on the key, and runs as a hash aggregate
    (partial before the shuffle) instead of a sort-based one.
    """
    return scores.distinct()


def scored_rows(scores: DataFrame, application: DataFrame) -> DataFrame:
    """Distinct non-null scores of known applications, with the label attached."""
    labels = application.select("SK_ID_CURR", "TARGET")
    present = distinct_scores(scores.where(F.col("SCORE").isNotNull()))
    return present.join(labels, "SK_ID_CURR", "inner")


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_rows(load_model_scores(spark, data_dir), load_application(spark, data_dir))


def _with_prediction(df: DataFrame) -> DataFrame:
    return df.withColumn("prediction", ev.predict_at_threshold(F.col("SCORE")))


# ---------------------------------------------------------------- predictions

def threshold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct non-null score with its 0/1 prediction at 0.5 (0.5 itself is 0)."""
    scores = distinct_scores(load_model_scores(spark, data_dir).where(F.col("SCORE").isNotNull()))
    return _with_prediction(scores).select("SK_ID_CURR", "RUN_ID", "SPLIT", "SCORE", "prediction")


THRESHOLD_PREDICTIONS_SQL = """
SELECT DISTINCT SK_ID_CURR, RUN_ID, SPLIT, SCORE,
       CAST(CASE WHEN SCORE > 0.5 THEN 1 ELSE 0 END AS INTEGER) AS prediction
FROM model_scores WHERE SCORE IS NOT NULL
"""

# Shared prefix of the oracle statements: the scored rows.
SCORED_ROWS_SQL = """
WITH s AS (SELECT DISTINCT SK_ID_CURR, RUN_ID, SPLIT, SCORE FROM model_scores WHERE SCORE IS NOT NULL),
r AS (SELECT s.*, a.TARGET FROM s JOIN application a USING (SK_ID_CURR))
"""

# ------------------------------------------------------------------ exact AUC

def roc_auc_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of each run over all its scored rows, splits together."""
    return ev.roc_auc(_scored(spark, data_dir), "TARGET", "SCORE", ["RUN_ID"])


def _auc_sql(keys: str) -> str:
    return SCORED_ROWS_SQL + f"""
, c AS (SELECT {keys}, SCORE, count(*) FILTER (WHERE TARGET = 1) AS pos,
               count(*) FILTER (WHERE TARGET = 0) AS neg FROM r GROUP BY {keys}, SCORE),
w AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY {keys} ORDER BY SCORE
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb FROM c)
SELECT {keys}, CAST(sum(pos) AS BIGINT) AS n_pos, CAST(sum(neg) AS BIGINT) AS n_neg,
  CASE WHEN sum(pos) > 0 AND sum(neg) > 0
       THEN sum(pos * (nb + neg / 2.0)) / (CAST(sum(pos) AS DOUBLE) * CAST(sum(neg) AS DOUBLE)) END AS auc
FROM w GROUP BY {keys}
"""


ROC_AUC_BY_RUN_SQL = _auc_sql("RUN_ID")


def auc_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of each run on its train, validation and test rows."""
    return ev.roc_auc(_scored(spark, data_dir), "TARGET", "SCORE", RUN_SPLIT)


AUC_BY_SPLIT_SQL = _auc_sql("RUN_ID, SPLIT")


def auc_by_contract_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC of each run's test scores within each loan contract type."""
    app = load_application(spark, data_dir)
    scores = load_model_scores(spark, data_dir).where(F.col("SPLIT") == "test")
    rows = scored_rows(scores, app).join(
        app.select("SK_ID_CURR", "NAME_CONTRACT_TYPE"), "SK_ID_CURR", "inner"
    )
    return ev.roc_auc(rows, "TARGET", "SCORE", ["RUN_ID", "NAME_CONTRACT_TYPE"])


AUC_BY_CONTRACT_TYPE_SQL = """
WITH s AS (SELECT DISTINCT SK_ID_CURR, RUN_ID, SPLIT, SCORE FROM model_scores
           WHERE SCORE IS NOT NULL AND SPLIT = 'test'),
r AS (SELECT s.*, a.TARGET, a.NAME_CONTRACT_TYPE FROM s JOIN application a USING (SK_ID_CURR))
, c AS (SELECT RUN_ID, NAME_CONTRACT_TYPE, SCORE, count(*) FILTER (WHERE TARGET = 1) AS pos,
               count(*) FILTER (WHERE TARGET = 0) AS neg FROM r GROUP BY ALL),
w AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY RUN_ID, NAME_CONTRACT_TYPE ORDER BY SCORE
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb FROM c)
SELECT RUN_ID, NAME_CONTRACT_TYPE, CAST(sum(pos) AS BIGINT) AS n_pos, CAST(sum(neg) AS BIGINT) AS n_neg,
  CASE WHEN sum(pos) > 0 AND sum(neg) > 0
       THEN sum(pos * (nb + neg / 2.0)) / (CAST(sum(pos) AS DOUBLE) * CAST(sum(neg) AS DOUBLE)) END AS auc
FROM w GROUP BY ALL
"""


def approx_auc_by_run(spark: SparkSession, data_dir: str, n_bins: int = 2000) -> DataFrame:
    """AUC per run and split from quantile bins of the score.

    Scores are replaced by their approximate n_bins-quantile bin (equal scores
    share a bin); pairs inside one bin count half.  Every bin holds about
    1/n_bins of the rows unless it is one tied value, so the error stays far
    below 1% while the work is one quantile pass and one small aggregate.
    """
    rows = _scored(spark, data_dir)
    binned = quantile_bucket(rows, RUN_SPLIT, "SCORE", n_bins, bucket_col="score_bin")
    counts = ev.score_counts(binned, "TARGET", "score_bin", RUN_SPLIT)
    return ev.auc_from_counts(counts, "score_bin", RUN_SPLIT)


# --------------------------------------------------------------- 0.5 threshold

def _confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.confusion_counts(_with_prediction(_scored(spark, data_dir)), "TARGET", "prediction", RUN_SPLIT)


def misclassification_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of scored rows whose 0.5-threshold prediction misses the label."""
    c = _confusion(spark, data_dir)
    return c.select(*RUN_SPLIT, "n", ev.misclassified_pct(c).alias("misclassified_pct"))


MISCLASSIFICATION_RATE_SQL = SCORED_ROWS_SQL + """
SELECT RUN_ID, SPLIT, count(*) AS n,
  100.0 * count(*) FILTER (WHERE (CASE WHEN SCORE > 0.5 THEN 1 ELSE 0 END) <> TARGET) / count(*) AS misclassified_pct
FROM r GROUP BY RUN_ID, SPLIT
"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four (actual, predicted) cells per run and split, empty ones as 0."""
    return ev.confusion_cells(_confusion(spark, data_dir), RUN_SPLIT)


_CELLS_SQL = SCORED_ROWS_SQL + """
, p AS (SELECT RUN_ID, SPLIT, TARGET AS actual, CASE WHEN SCORE > 0.5 THEN 1 ELSE 0 END AS predicted FROM r),
g AS (SELECT DISTINCT RUN_ID, SPLIT FROM p),
grid AS (SELECT g.RUN_ID, g.SPLIT, a.actual, b.predicted FROM g,
         (VALUES (0), (1)) a(actual), (VALUES (0), (1)) b(predicted)),
cells AS (SELECT grid.RUN_ID, grid.SPLIT, CAST(grid.actual AS INTEGER) AS actual,
          CAST(grid.predicted AS INTEGER) AS predicted,
          CAST(count(p.actual) AS BIGINT) AS n
   FROM grid LEFT JOIN p ON grid.RUN_ID = p.RUN_ID AND grid.SPLIT = p.SPLIT
        AND grid.actual = p.actual AND grid.predicted = p.predicted
   GROUP BY ALL)
"""

CONFUSION_MATRIX_SQL = _CELLS_SQL + "SELECT * FROM cells"

RECALL_MATRIX_SQL = _CELLS_SQL + """
SELECT *, CASE WHEN sum(n) OVER (PARTITION BY RUN_ID, SPLIT, actual) > 0
  THEN n / sum(n) OVER (PARTITION BY RUN_ID, SPLIT, actual) END AS value FROM cells
"""

PRECISION_MATRIX_SQL = _CELLS_SQL + """
SELECT *, CASE WHEN sum(n) OVER (PARTITION BY RUN_ID, SPLIT, predicted) > 0
  THEN n / sum(n) OVER (PARTITION BY RUN_ID, SPLIT, predicted) END AS value FROM cells
"""


def recall_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion cells over their actual-class totals."""
    return ev.normalised_cells(_confusion(spark, data_dir), RUN_SPLIT, "actual")


def precision_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion cells over their predicted-class totals (null if never predicted)."""
    return ev.normalised_cells(_confusion(spark, data_dir), RUN_SPLIT, "predicted")


def score_evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per run and split: size, unmatched ids, AUC, misclassification, confusion."""
    scores = load_model_scores(spark, data_dir)
    app = load_application(spark, data_dir)
    rows = _with_prediction(scored_rows(scores, app))
    counts = ev.confusion_counts(rows, "TARGET", "prediction", RUN_SPLIT)
    auc = ev.roc_auc(rows, "TARGET", "SCORE", RUN_SPLIT).select(*RUN_SPLIT, "auc")
    unmatched = (
        distinct_scores(scores.where(F.col("SCORE").isNotNull()))
        .join(app.select("SK_ID_CURR"), "SK_ID_CURR", "left_anti")
        .groupBy(*RUN_SPLIT)
        .agg(F.count_distinct("SK_ID_CURR").alias("n_unmatched"))
    )
    return (
        counts.join(auc, RUN_SPLIT, "left")
        .join(unmatched, RUN_SPLIT, "left")
        .select(
            *RUN_SPLIT,
            "n",
            F.coalesce(F.col("n_unmatched"), F.lit(0)).cast("long").alias("n_unmatched"),
            "auc",
            ev.misclassified_pct(counts).alias("misclassified_pct"),
            "tn", "fp", "fn", "tp",
        )
    )


SCORE_EVALUATION_REPORT_SQL = (
    SCORED_ROWS_SQL + """
, c AS (SELECT RUN_ID, SPLIT, SCORE, count(*) FILTER (WHERE TARGET = 1) AS pos,
               count(*) FILTER (WHERE TARGET = 0) AS neg FROM r GROUP BY RUN_ID, SPLIT, SCORE),
w AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY RUN_ID, SPLIT ORDER BY SCORE
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb FROM c),
auc AS (SELECT RUN_ID, SPLIT, CASE WHEN sum(pos) > 0 AND sum(neg) > 0
       THEN sum(pos * (nb + neg / 2.0)) / (CAST(sum(pos) AS DOUBLE) * CAST(sum(neg) AS DOUBLE)) END AS auc
       FROM w GROUP BY RUN_ID, SPLIT),
um AS (SELECT RUN_ID, SPLIT, count(DISTINCT SK_ID_CURR) AS n_unmatched FROM s
       WHERE SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM application) GROUP BY RUN_ID, SPLIT),
cm AS (SELECT RUN_ID, SPLIT, count(*) AS n,
       count(*) FILTER (WHERE TARGET = 0 AND SCORE <= 0.5) AS tn,
       count(*) FILTER (WHERE TARGET = 0 AND SCORE > 0.5) AS fp,
       count(*) FILTER (WHERE TARGET = 1 AND SCORE <= 0.5) AS fn,
       count(*) FILTER (WHERE TARGET = 1 AND SCORE > 0.5) AS tp
       FROM r GROUP BY RUN_ID, SPLIT)
SELECT cm.RUN_ID, cm.SPLIT, CAST(n AS BIGINT) AS n, CAST(coalesce(um.n_unmatched, 0) AS BIGINT) AS n_unmatched,
  auc.auc, 100.0 * (fp + fn) / n AS misclassified_pct,
  CAST(tn AS BIGINT) AS tn, CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn, CAST(tp AS BIGINT) AS tp
FROM cm LEFT JOIN auc USING (RUN_ID, SPLIT) LEFT JOIN um USING (RUN_ID, SPLIT)
"""
)


# ------------------------------------------------------------ curves and KS

def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points per run and split, collinear inner points dropped, (+inf, 0, 0) first."""
    return ev.roc_curve(_scored(spark, data_dir), "TARGET", "SCORE", RUN_SPLIT)


ROC_CURVE_SQL = SCORED_ROWS_SQL + """
, c AS (SELECT RUN_ID, SPLIT, SCORE, count(*) FILTER (WHERE TARGET = 1) AS pos,
               count(*) FILTER (WHERE TARGET = 0) AS neg FROM r GROUP BY RUN_ID, SPLIT, SCORE),
t AS (SELECT RUN_ID, SPLIT, sum(pos) AS P, sum(neg) AS N FROM c GROUP BY RUN_ID, SPLIT),
p AS (SELECT RUN_ID, SPLIT, SCORE AS threshold,
        sum(neg) OVER (PARTITION BY RUN_ID, SPLIT ORDER BY SCORE DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp,
        sum(pos) OVER (PARTITION BY RUN_ID, SPLIT ORDER BY SCORE DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp
      FROM c),
q AS (SELECT *, lag(fp) OVER w AS fp_prev, lead(fp) OVER w AS fp_next,
               lag(tp) OVER w AS tp_prev, lead(tp) OVER w AS tp_next
      FROM p WINDOW w AS (PARTITION BY RUN_ID, SPLIT ORDER BY threshold DESC)),
k AS (SELECT RUN_ID, SPLIT, threshold, fp, tp FROM q
      WHERE fp_prev IS NULL OR fp_next IS NULL
         OR NOT (fp_prev - 2 * fp + fp_next = 0 AND tp_prev - 2 * tp + tp_next = 0)
      UNION ALL SELECT RUN_ID, SPLIT, CAST('inf' AS DOUBLE), 0, 0 FROM t)
SELECT k.RUN_ID, k.SPLIT, CAST(threshold AS DOUBLE) AS threshold, CAST(fp AS BIGINT) AS fp, CAST(tp AS BIGINT) AS tp,
  CASE WHEN t.N > 0 THEN fp / t.N END AS fpr, CASE WHEN t.P > 0 THEN tp / t.P END AS tpr
FROM k JOIN t USING (RUN_ID, SPLIT)
"""


def ks_statistic_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest gap between true- and false-positive rates over score thresholds."""
    return ev.ks_statistic(_scored(spark, data_dir), "TARGET", "SCORE", RUN_SPLIT)


KS_STATISTIC_BY_RUN_SQL = SCORED_ROWS_SQL + """
, c AS (SELECT RUN_ID, SPLIT, SCORE, count(*) FILTER (WHERE TARGET = 1) AS pos,
               count(*) FILTER (WHERE TARGET = 0) AS neg FROM r GROUP BY RUN_ID, SPLIT, SCORE),
t AS (SELECT RUN_ID, SPLIT, sum(pos) AS P, sum(neg) AS N FROM c GROUP BY RUN_ID, SPLIT),
p AS (SELECT RUN_ID, SPLIT, SCORE AS th,
        sum(neg) OVER (PARTITION BY RUN_ID, SPLIT ORDER BY SCORE DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp,
        sum(pos) OVER (PARTITION BY RUN_ID, SPLIT ORDER BY SCORE DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp
      FROM c),
g AS (SELECT p.RUN_ID, p.SPLIT, th, CASE WHEN P > 0 AND N > 0 THEN tp / P - fp / N END AS gap,
        CASE WHEN P > 0 AND N > 0 THEN tp * N - fp * P END AS exact_gap, P, N
      FROM p JOIN t USING (RUN_ID, SPLIT)),
m AS (SELECT RUN_ID, SPLIT, max(gap) AS mg, max(exact_gap) AS me, max(P) AS P, max(N) AS N FROM g GROUP BY ALL),
b AS (SELECT g.RUN_ID, g.SPLIT, max(th) AS bt FROM g JOIN m USING (RUN_ID, SPLIT) WHERE g.exact_gap = m.me GROUP BY ALL)
SELECT m.RUN_ID, m.SPLIT, CAST(P AS BIGINT) AS n_pos, CAST(N AS BIGINT) AS n_neg,
  CASE WHEN P > 0 AND N > 0 THEN greatest(mg, 0.0) END AS ks,
  CASE WHEN P > 0 AND N > 0 AND mg > 0 THEN bt END AS ks_threshold
FROM m LEFT JOIN b USING (RUN_ID, SPLIT)
"""


# -------------------------------------------------------------- agreement

def run_prediction_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each pair of runs gives the same 0.5-threshold prediction.

    Predictions are pivoted to one row per application with one column per run
    (the run list is small metadata), and every pair of runs is then counted by
    aggregate expressions over that one table: no self-join, no pair rows.
    """
    scores = distinct_scores(load_model_scores(spark, data_dir).where(F.col("SCORE").isNotNull()))
    preds = _with_prediction(scores)
    runs = sorted(r["RUN_ID"] for r in preds.select("RUN_ID").distinct().collect())
    wide = preds.groupBy("SK_ID_CURR").pivot("RUN_ID", runs).agg(F.first("prediction"))
    aggs, pairs = [], []
    for i, a in enumerate(runs):
        for b in runs[i + 1:]:
            pa, pb = F.col(f"`{a}`"), F.col(f"`{b}`")
            both = pa.isNotNull() & pb.isNotNull()
            j = len(pairs)
            aggs += [
                F.count_if(both).alias(f"c{j}"),
                F.count_if(both & (pa == pb)).alias(f"a{j}"),
                F.count_if(both & (pa == 1) & (pb == 1)).alias(f"o{j}"),
            ]
            pairs.append((a, b))
    schema = "run_a string, run_b string, n_common bigint, n_agree bigint, n_both_1 bigint"
    if not pairs:
        return spark.createDataFrame([], schema).withColumn("agreement", F.lit(None).cast("double"))
    counted = wide.agg(*aggs)
    stack = ", ".join(
        f"'{a.replace(chr(39), chr(92) + chr(39))}', '{b.replace(chr(39), chr(92) + chr(39))}', c{j}, a{j}, o{j}"
        for j, (a, b) in enumerate(pairs)
    )
    long = counted.select(F.expr(f"stack({len(pairs)}, {stack}) as (run_a, run_b, n_common, n_agree, n_both_1)"))
    return long.select(
        "run_a", "run_b",
        F.col("n_common").cast("long"), F.col("n_agree").cast("long"), F.col("n_both_1").cast("long"),
        F.when(F.col("n_common") > 0, F.col("n_agree") / F.col("n_common")).alias("agreement"),
    )


RUN_PREDICTION_AGREEMENT_SQL = """
WITH s AS (SELECT DISTINCT SK_ID_CURR, RUN_ID, CASE WHEN SCORE > 0.5 THEN 1 ELSE 0 END AS p
           FROM model_scores WHERE SCORE IS NOT NULL),
runs AS (SELECT DISTINCT RUN_ID FROM s),
pairs AS (SELECT a.RUN_ID AS run_a, b.RUN_ID AS run_b FROM runs a JOIN runs b ON a.RUN_ID < b.RUN_ID),
m AS (SELECT x.RUN_ID AS run_a, y.RUN_ID AS run_b, count(*) AS n_common,
        count(*) FILTER (WHERE x.p = y.p) AS n_agree, count(*) FILTER (WHERE x.p = 1 AND y.p = 1) AS n_both_1
      FROM s x JOIN s y ON x.SK_ID_CURR = y.SK_ID_CURR AND x.RUN_ID < y.RUN_ID GROUP BY ALL)
SELECT pairs.run_a, pairs.run_b, CAST(coalesce(n_common, 0) AS BIGINT) AS n_common,
  CAST(coalesce(n_agree, 0) AS BIGINT) AS n_agree, CAST(coalesce(n_both_1, 0) AS BIGINT) AS n_both_1,
  CASE WHEN n_common > 0 THEN n_agree / n_common END AS agreement
FROM pairs LEFT JOIN m USING (run_a, run_b)
"""


# -------------------------------------------------------------- fixed bins

N_SCORE_BINS = 10


def score_bin(score) -> F.Column:
    """Bin b of [b/10, (b+1)/10), the number of inner edges reached; 1.0 joins bin 9."""
    return sum((score >= b / N_SCORE_BINS).cast("int") for b in range(1, N_SCORE_BINS))


def _valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    s = F.col("SCORE")
    scores = load_model_scores(spark, data_dir).where(s.isNotNull() & ~F.isnan(s) & (s >= 0) & (s <= 1))
    return distinct_scores(scores).withColumn("bin", score_bin(F.col("SCORE")))


def _run_histograms(scores: DataFrame) -> DataFrame:
    per_run = scores.groupBy("RUN_ID").agg(
        F.count(F.lit(1)).alias("run_rows"),
        *[F.count_if(F.col("bin") == b).alias(f"n{b}") for b in range(N_SCORE_BINS)],
    )
    cells = ", ".join(f"{b}, n{b}" for b in range(N_SCORE_BINS))
    return per_run.select("RUN_ID", "run_rows", F.expr(f"stack({N_SCORE_BINS}, {cells}) as (bin, n)"))


def score_histogram_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's valid scores over ten fixed bins on [0, 1], empty bins included."""
    h = _run_histograms(_valid_scores(spark, data_dir))
    return h.select(
        "RUN_ID",
        F.col("bin").cast("int"),
        (F.col("bin") / 10.0).alias("lower"),
        ((F.col("bin") + 1) / 10.0).alias("upper"),
        F.col("n").cast("long"),
        (F.col("n") / F.col("run_rows")).alias("share"),
    )


_VALID_SQL = """
WITH s AS (SELECT DISTINCT SK_ID_CURR, RUN_ID, SPLIT, SCORE FROM model_scores
           WHERE SCORE IS NOT NULL AND NOT isnan(SCORE) AND SCORE >= 0 AND SCORE <= 1),
b AS (SELECT *, CAST(len(list_filter(range(1, 10), lambda b: SCORE >= b / 10)) AS INTEGER) AS bin FROM s),
runs AS (SELECT RUN_ID, count(*) AS run_rows FROM b GROUP BY RUN_ID),
grid AS (SELECT RUN_ID, run_rows, CAST(g.bin AS INTEGER) AS bin FROM runs, range(10) g(bin)),
h AS (SELECT grid.RUN_ID, grid.bin, run_rows, count(b.SCORE) AS n FROM grid
      LEFT JOIN b ON grid.RUN_ID = b.RUN_ID AND grid.bin = b.bin GROUP BY ALL)
"""

SCORE_HISTOGRAM_BY_RUN_SQL = _VALID_SQL + """
SELECT RUN_ID, bin, bin / 10.0 AS lower, (bin + 1) / 10.0 AS upper, CAST(n AS BIGINT) AS n, n / run_rows AS share FROM h
"""


def previous_runs(scores: DataFrame) -> DataFrame:
    """RUN_ID and previous_run_id of every run but the first, by least SCORED_AT, ties by id."""
    order = scores.groupBy("RUN_ID").agg(F.min("SCORED_AT").alias("first_scored"))
    # One row per run: a small table, so an unpartitioned window over it is cheap.
    before = F.lag("RUN_ID").over(Window.orderBy("first_scored", "RUN_ID"))
    return order.select("RUN_ID", before.alias("previous_run_id")).where(F.col("previous_run_id").isNotNull())


def stability_index(scores: DataFrame, histograms: DataFrame) -> DataFrame:
    """Population stability of each run against the one before; a run without valid scores has empty bins."""
    bins = F.explode(F.sequence(F.lit(0), F.lit(N_SCORE_BINS - 1))).alias("bin")
    pairs = previous_runs(scores).select("RUN_ID", "previous_run_id", bins)
    shares = histograms.select("RUN_ID", "bin", "run_rows", (F.col("n") / F.col("run_rows")).alias("share"))
    earlier = shares.select(
        F.col("RUN_ID").alias("previous_run_id"), "bin",
        F.col("run_rows").alias("previous_rows"), F.col("share").alias("previous_share"),
    )
    both = pairs.join(shares, ["RUN_ID", "bin"], "left").join(earlier, ["previous_run_id", "bin"], "left")
    now, before = F.col("share"), F.col("previous_share")
    filled = F.coalesce((now > 0) & (before > 0), F.lit(False))
    return both.groupBy("RUN_ID", "previous_run_id").agg(
        F.coalesce(F.max("run_rows"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.max("previous_rows"), F.lit(0)).cast("long").alias("n_previous"),
        F.coalesce(F.sum(F.when(filled, (now - before) * F.log(now / before))), F.lit(0.0)).alias("psi"),
        F.count_if(~filled).cast("int").alias("n_skipped_bins"),
    )


def score_stability_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population stability index of each run's bins against the run before it."""
    return stability_index(load_model_scores(spark, data_dir), _run_histograms(_valid_scores(spark, data_dir)))


SCORE_STABILITY_INDEX_SQL = _VALID_SQL + """
, o AS (SELECT RUN_ID, min(SCORED_AT) AS f FROM model_scores GROUP BY RUN_ID),
ord AS (SELECT RUN_ID, lag(RUN_ID) OVER (ORDER BY f, RUN_ID) AS previous_run_id FROM o),
sh AS (SELECT RUN_ID, bin, run_rows, n / run_rows AS share FROM h)
SELECT ord.RUN_ID, ord.previous_run_id, CAST(coalesce(max(a.run_rows), 0) AS BIGINT) AS n_rows,
  CAST(coalesce(max(e.run_rows), 0) AS BIGINT) AS n_previous,
  coalesce(sum(CASE WHEN a.share > 0 AND e.share > 0 THEN (a.share - e.share) * ln(a.share / e.share) END), 0.0) AS psi,
  CAST(count(*) FILTER (WHERE NOT coalesce(a.share > 0 AND e.share > 0, false)) AS INTEGER) AS n_skipped_bins
FROM ord CROSS JOIN range(10) g(bin)
LEFT JOIN sh a ON a.RUN_ID = ord.RUN_ID AND a.bin = g.bin
LEFT JOIN sh e ON e.RUN_ID = ord.previous_run_id AND e.bin = g.bin
WHERE ord.previous_run_id IS NOT NULL GROUP BY ord.RUN_ID, ord.previous_run_id
"""


def _labelled_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored rows of known applications with a score in [0, 1]."""
    return _scored(spark, data_dir).where(~F.isnan("SCORE") & F.col("SCORE").between(0, 1))


def auc_gain(scores: DataFrame, labelled: DataFrame) -> DataFrame:
    """Compare each run with the one before on the test applications that both scored."""
    test = labelled.where(F.col("SPLIT") == "test").select("RUN_ID", "SK_ID_CURR", "TARGET", "SCORE")
    earlier = test.select(F.col("RUN_ID").alias("previous_run_id"), "SK_ID_CURR", F.col("SCORE").alias("PREVIOUS_SCORE"))
    runs = previous_runs(scores)
    shared = test.join(F.broadcast(runs), "RUN_ID").join(earlier, ["previous_run_id", "SK_ID_CURR"])
    found = ev.auc_difference(shared, "RUN_ID", "TARGET", "SCORE", "PREVIOUS_SCORE")
    return runs.join(found, "RUN_ID", "left").select(
        "RUN_ID", "previous_run_id",
        F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("n_pos", F.lit(0)).alias("n_defaulted"),
        "auc", F.col("other_auc").alias("previous_auc"), "gain", "std_error",
        F.when(F.col("std_error") > 0, F.col("gain") / F.col("std_error")).alias("z"),
    )


def auc_gain_between_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of each run on the test applications it shares with the run before it, the
    gain and its standard error: a gain of under two errors may be chance."""
    return auc_gain(load_model_scores(spark, data_dir), _labelled_in_range(spark, data_dir))


AUC_GAIN_BETWEEN_RUNS_SQL = SCORED_ROWS_SQL + """
, o AS (SELECT RUN_ID, min(SCORED_AT) AS f FROM model_scores GROUP BY RUN_ID),
ord AS (SELECT RUN_ID, lag(RUN_ID) OVER (ORDER BY f, RUN_ID) AS previous_run_id FROM o),
t AS (SELECT * FROM r WHERE SPLIT = 'test' AND NOT isnan(SCORE) AND SCORE BETWEEN 0 AND 1),
m AS (SELECT a.RUN_ID, a.SK_ID_CURR, a.TARGET, a.SCORE AS score, b.SCORE AS earlier
      FROM ord JOIN t a USING (RUN_ID) JOIN t b ON b.RUN_ID = ord.previous_run_id AND b.SK_ID_CURR = a.SK_ID_CURR),
p AS (SELECT d.RUN_ID, d.SK_ID_CURR AS d, g.SK_ID_CURR AS g,
        CASE WHEN d.score > g.score THEN 1.0 WHEN d.score = g.score THEN 0.5 ELSE 0.0 END AS now,
        CASE WHEN d.earlier > g.earlier THEN 1.0 WHEN d.earlier = g.earlier THEN 0.5 ELSE 0.0 END AS before
      FROM m d JOIN m g ON d.RUN_ID = g.RUN_ID AND d.TARGET = 1 AND g.TARGET = 0),
a AS (SELECT RUN_ID, var_samp(x) / count(*) AS part FROM (SELECT RUN_ID, d, avg(now - before) AS x FROM p GROUP BY ALL) GROUP BY RUN_ID),
b AS (SELECT RUN_ID, var_samp(x) / count(*) AS part FROM (SELECT RUN_ID, g, avg(now - before) AS x FROM p GROUP BY ALL) GROUP BY RUN_ID),
n AS (SELECT RUN_ID, count(*) AS n, count(*) FILTER (WHERE TARGET = 1) AS n_defaulted FROM m GROUP BY RUN_ID),
u AS (SELECT RUN_ID, avg(now) AS auc, avg(before) AS previous_auc FROM p GROUP BY RUN_ID)
SELECT ord.RUN_ID, ord.previous_run_id, coalesce(n.n, 0) AS n, coalesce(n.n_defaulted, 0) AS n_defaulted, auc, previous_auc,
  auc - previous_auc AS gain, sqrt(a.part + b.part) AS std_error,
  CASE WHEN a.part + b.part > 0 THEN (auc - previous_auc) / sqrt(a.part + b.part) END AS z
FROM ord LEFT JOIN n USING (RUN_ID) LEFT JOIN u USING (RUN_ID) LEFT JOIN a USING (RUN_ID) LEFT JOIN b USING (RUN_ID)
WHERE ord.previous_run_id IS NOT NULL
"""


def calibrated_default_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default probability of each run's test scores, learned from what became of its validation rows."""
    rows = _labelled_in_range(spark, data_dir)
    blocks = isotonic_blocks(rows.where(F.col("SPLIT") == "valid"), "RUN_ID", "TARGET", "SCORE")
    test = rows.where(F.col("SPLIT") == "test").select("RUN_ID", "SK_ID_CURR", "SCORE")
    return calibrate(test, blocks, "RUN_ID", "SCORE", "default_probability")


def score_calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and score bin: mean score against the observed default rate."""
    s = F.col("SCORE")
    rows = _scored(spark, data_dir).where(~F.isnan(s) & (s >= 0) & (s <= 1))
    binned = rows.withColumn("bin", score_bin(s))
    agg = binned.groupBy("RUN_ID", "bin").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("SCORE").alias("mean_score"),
        F.avg(F.col("TARGET").cast("double")).alias("default_rate"),
    )
    return agg.select(
        "RUN_ID", F.col("bin").cast("int"), "n", "mean_score", "default_rate",
        (F.col("mean_score") - F.col("default_rate")).alias("gap"),
    )


SCORE_CALIBRATION_TABLE_SQL = SCORED_ROWS_SQL + """
, b AS (SELECT *, CAST(len(list_filter(range(1, 10), lambda b: SCORE >= b / 10)) AS INTEGER) AS bin FROM r
        WHERE NOT isnan(SCORE) AND SCORE >= 0 AND SCORE <= 1)
SELECT RUN_ID, bin, count(*) AS n, avg(SCORE) AS mean_score, avg(TARGET) AS default_rate,
       avg(SCORE) - avg(TARGET) AS gap FROM b GROUP BY RUN_ID, bin
"""


# ------------------------------------------------------------- load times

def hourly_score_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each run scored per UTC hour of SCORED_AT, with null and late counts."""
    scores = distinct_scores(load_model_scores(spark, data_dir))
    return hourly_volume(scores)


def hourly_volume(scores: DataFrame) -> DataFrame:
    """Hourly windows of SCORED_AT per run over distinct score rows."""
    late = F.col("LOADED_AT") >= F.col("SCORED_AT") + F.expr("INTERVAL 24 HOURS")
    return (
        scores.groupBy("RUN_ID", F.window("SCORED_AT", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("n_scored"),
            F.count_if(F.col("SCORE").isNull()).alias("n_null_score"),
            F.count_if(late).alias("n_late"),
        )
        .select("RUN_ID", F.col("w.start").alias("hour_start"), "n_scored", "n_null_score", "n_late")
    )


HOURLY_SCORE_VOLUME_SQL = """
WITH s AS (SELECT DISTINCT * FROM model_scores)
SELECT RUN_ID, CAST(date_trunc('hour', SCORED_AT AT TIME ZONE 'UTC') AS TIMESTAMP) AS hour_start,
  count(*) AS n_scored, count(*) FILTER (WHERE SCORE IS NULL) AS n_null_score,
  count(*) FILTER (WHERE LOADED_AT >= SCORED_AT + INTERVAL 24 HOURS) AS n_late
FROM s GROUP BY ALL
"""


def _delay_seconds():
    return (F.unix_micros("LOADED_AT") - F.unix_micros("SCORED_AT")) / F.lit(1e6)


def score_load_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: exact p50/p99 of load delay (ceil(p*n)-th smallest), maximum, late rows."""
    scores = distinct_scores(load_model_scores(spark, data_dir)).withColumn("delay", _delay_seconds())
    pct = exact_percentiles(scores, "delay", [0.5, 0.99], ["RUN_ID"])
    other = scores.groupBy("RUN_ID").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max("delay").alias("max_delay_s"),
        F.count_if(F.col("delay") >= LATE_SECONDS).alias("n_late_1d"),
    )
    return other.join(pct, "RUN_ID", "left").select(
        "RUN_ID", "n_rows",
        F.col("q_0").alias("p50_delay_s"), F.col("q_1").alias("p99_delay_s"),
        "max_delay_s", "n_late_1d",
    )


SCORE_LOAD_DELAY_REPORT_SQL = """
WITH s AS (SELECT DISTINCT RUN_ID, SK_ID_CURR,
             (epoch_us(LOADED_AT) - epoch_us(SCORED_AT)) / 1e6 AS delay FROM model_scores),
r AS (SELECT *, row_number() OVER (PARTITION BY RUN_ID ORDER BY delay) AS k, count(*) OVER (PARTITION BY RUN_ID) AS n FROM s)
SELECT RUN_ID, max(n) AS n_rows,
  min(delay) FILTER (WHERE k >= greatest(ceil(0.5 * n), 1)) AS p50_delay_s,
  min(delay) FILTER (WHERE k >= greatest(ceil(0.99 * n), 1)) AS p99_delay_s,
  max(delay) AS max_delay_s, count(*) FILTER (WHERE delay >= 86400) AS n_late_1d
FROM r GROUP BY RUN_ID
"""


def score_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: copies, unknown applications, null/invalid scores, late and early loads."""
    scores = load_model_scores(spark, data_dir)
    app_ids = load_application(spark, data_dir).select("SK_ID_CURR").withColumn("__known", F.lit(True))
    per_key = scores.groupBy(*SCORE_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("SCORE").alias("SCORE"),
        F.first("SCORED_AT").alias("SCORED_AT"),
        F.first("LOADED_AT").alias("LOADED_AT"),
    )
    tagged = per_key.join(app_ids, "SK_ID_CURR", "left")
    s = F.col("SCORE")
    late = F.col("LOADED_AT") >= F.col("SCORED_AT") + F.expr("INTERVAL 24 HOURS")
    return tagged.groupBy("RUN_ID").agg(
        F.sum("copies").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        (F.sum("copies") - F.count(F.lit(1))).cast("long").alias("n_copies"),
        F.count_if(F.col("__known").isNull()).alias("n_orphan"),
        F.count_if(s.isNull()).alias("n_null_score"),
        F.count_if(s.isNotNull() & (F.isnan(s) | (s < 0) | (s > 1))).alias("n_invalid_score"),
        F.count_if(late).alias("n_late"),
        F.count_if(F.col("LOADED_AT") < F.col("SCORED_AT")).alias("n_early"),
    )


SCORE_INTEGRITY_REPORT_SQL = """
WITH d AS (SELECT DISTINCT * FROM model_scores),
c AS (SELECT RUN_ID, count(*) AS n_rows, count(DISTINCT SK_ID_CURR) AS n_distinct FROM model_scores GROUP BY RUN_ID)
SELECT d.RUN_ID, CAST(max(c.n_rows) AS BIGINT) AS n_rows, CAST(max(c.n_distinct) AS BIGINT) AS n_distinct,
  CAST(max(c.n_rows) - max(c.n_distinct) AS BIGINT) AS n_copies,
  count(*) FILTER (WHERE SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM application)) AS n_orphan,
  count(*) FILTER (WHERE SCORE IS NULL) AS n_null_score,
  count(*) FILTER (WHERE isnan(SCORE) OR SCORE < 0 OR SCORE > 1) AS n_invalid_score,
  count(*) FILTER (WHERE LOADED_AT >= SCORED_AT + INTERVAL 24 HOURS) AS n_late,
  count(*) FILTER (WHERE LOADED_AT < SCORED_AT) AS n_early
FROM d JOIN c USING (RUN_ID) GROUP BY d.RUN_ID
"""
