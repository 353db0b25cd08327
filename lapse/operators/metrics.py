"""Classifier metrics over scored tables: log loss, exact and approximate ROC AUC,
ROC points, confusion counts and calibration bins.

Exact AUC and ROC points need running totals over the distinct scores in
order. They are computed without a global sort:

1. scores are grouped to one row per distinct value (ties collapse, counts
   are combined map-side);
2. approximate quantiles of the distinct values cut the score range into at
   most ``buckets`` ranges - that list of cut points is the only thing that
   reaches the driver and its size is fixed by the caller;
3. totals per range form a table of at most ``buckets`` rows whose running
   sum gives each range's offset; it is broadcast back;
4. a window partitioned by range adds the running total inside each range.

Each window partition holds about ``distinct scores / buckets`` rows.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapse.functions.numeric import EPSILON, clip
from lapse.session import cut_lineage

ROWS_PER_BUCKET = 100_000
MAX_BUCKETS = 10_000


def _bucketed(df: DataFrame, col: str, buckets: int, out: str = "_bucket") -> DataFrame:
    if buckets <= 1:
        return df.withColumn(out, F.lit(0.0))
    probs = [i / buckets for i in range(1, buckets)]
    cuts = sorted(set(df.approxQuantile(col, probs, 1.0 / (4 * buckets))))
    splits = [float("-inf")] + cuts + [float("inf")]
    if len(splits) < 3:
        return df.withColumn(out, F.lit(0.0))
    return Bucketizer(splits=splits, inputCol=col, outputCol=out, handleInvalid="keep").transform(df)


def ordered_running_totals(df: DataFrame, order_col: str, value_cols: list[str],
                           group_cols=(), buckets: int | None = None) -> DataFrame:
    """Add ``<v>_before``: sum of ``v`` over rows of the same group with a smaller ``order_col``.

    ``df`` should hold one row per (group, order value); ties must already be
    collapsed.
    """
    group_cols = list(group_cols)
    if buckets is None:
        n = df.count()
        buckets = max(1, min(MAX_BUCKETS, n // ROWS_PER_BUCKET + 1))
    b = _bucketed(df, order_col, buckets)
    totals = b.groupBy(*group_cols, "_bucket").agg(*[F.sum(v).alias(f"_t_{v}") for v in value_cols])
    w_off = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group_cols, "_bucket", *[
        F.coalesce(F.sum(f"_t_{v}").over(w_off), F.lit(0)).alias(f"_o_{v}") for v in value_cols])
    w_in = (Window.partitionBy(*group_cols, "_bucket").orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1))
    joined = b.join(F.broadcast(offsets), [*group_cols, "_bucket"], "inner")
    return joined.select(
        *[c for c in b.columns if c != "_bucket"],
        *[(F.col(f"_o_{v}") + F.coalesce(F.sum(v).over(w_in), F.lit(0))).alias(f"{v}_before")
          for v in value_cols])


def score_counts(scored: DataFrame, score_col: str = "p", label_col: str = "y",
                 group_cols=()) -> DataFrame:
    """One row per (group, distinct score): positives and negatives at that score."""
    return scored.groupBy(*group_cols, score_col).agg(
        F.sum(F.when(F.col(label_col) == 1, 1).otherwise(0)).cast("bigint").alias("pos"),
        F.sum(F.when(F.col(label_col) == 1, 0).otherwise(1)).cast("bigint").alias("neg"))


def evaluation(scored: DataFrame, score_col: str = "p", label_col: str = "y",
               group_cols=()) -> DataFrame:
    """rows, positives, log_loss and exact roc_auc per group, from one pass over distinct scores.

    Log loss is a sum over rows, so it is also a sum over distinct scores
    weighted by their positive and negative counts; AUC is the Mann-Whitney
    sum, a tied pair counting one half, NULL when a class is absent.
    """
    group_cols = list(group_cols)
    counts = cut_lineage(score_counts(scored, score_col, label_col, group_cols))
    run = ordered_running_totals(counts, score_col, ["neg"], group_cols)
    pc = clip(F.col(score_col), EPSILON, 1.0 - EPSILON)
    loss = -(F.col("pos") * F.log(pc) + F.col("neg") * F.log(F.lit(1.0) - pc))
    agg = run.groupBy(*group_cols).agg(
        F.sum("pos").alias("_p"), F.sum("neg").alias("_n"), F.sum(loss).alias("_loss"),
        F.sum(F.col("pos") * (F.col("neg_before") + F.col("neg") * 0.5)).alias("_u"))
    return agg.select(
        *group_cols,
        (F.col("_p") + F.col("_n")).cast("bigint").alias("rows"),
        F.col("_p").cast("bigint").alias("positives"),
        (F.col("_loss") / (F.col("_p") + F.col("_n"))).alias("log_loss"),
        F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_u") / (F.col("_p").cast("double") * F.col("_n")))
        .alias("roc_auc"))


def roc_points(scored: DataFrame, score_col: str = "p", label_col: str = "y") -> DataFrame:
    """Per distinct score t: rows at t, TPR and FPR of the rule score >= t."""
    counts = cut_lineage(score_counts(scored, score_col, label_col))
    tot = counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).first()
    P, N = int(tot["P"] or 0), int(tot["N"] or 0)
    run = ordered_running_totals(counts, score_col, ["pos", "neg"])
    return run.select(
        F.col(score_col).alias("threshold"),
        (F.col("pos") + F.col("neg")).cast("bigint").alias("rows"),
        ((F.lit(P) - F.col("pos_before")) / F.lit(P)).alias("tpr") if P else F.lit(None).cast("double").alias("tpr"),
        ((F.lit(N) - F.col("neg_before")) / F.lit(N)).alias("fpr") if N else F.lit(None).cast("double").alias("fpr"))


def approx_auc(scored: DataFrame, score_col: str = "p", label_col: str = "y",
               bins: int = 2_000) -> DataFrame:
    """ROC AUC over quantile bins of the scores: two passes, a table of at most ``bins`` rows.

    Pairs inside one bin count one half; equal-frequency bins keep that error
    near ``1 / bins`` of the pairs.
    """
    py = cut_lineage(scored.select(F.col(score_col).alias("p"), F.col(label_col).alias("y")))
    b = _bucketed(py, "p", bins)
    counts = score_counts(b, "_bucket", "y")
    w = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    run = counts.withColumn("neg_before", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    return run.agg(
        F.sum("pos").alias("_p"), F.sum("neg").alias("_n"),
        F.sum(F.col("pos") * (F.col("neg_before") + F.col("neg") * 0.5)).alias("_u")).select(
        (F.col("_p") + F.col("_n")).cast("bigint").alias("rows"),
        F.col("_p").cast("bigint").alias("positives"),
        F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_u") / (F.col("_p").cast("double") * F.col("_n")))
        .alias("roc_auc"))


def confusion(scored: DataFrame, pred_col: str = "churn_prediction", label_col: str = "y") -> DataFrame:
    y, c = F.col(label_col), F.col(pred_col)
    return scored.agg(
        F.count_if((y == 1) & (c == 1)).alias("true_positives"),
        F.count_if((y == 0) & (c == 1)).alias("false_positives"),
        F.count_if((y == 0) & (c == 0)).alias("true_negatives"),
        F.count_if((y == 1) & (c == 0)).alias("false_negatives"))


def calibration(scored: DataFrame, score_col: str = "p", label_col: str = "y",
                bins: int = 10) -> DataFrame:
    """Equal-width reliability bins over [0, 1]; p = 1 falls in the last bin."""
    b = F.least(F.floor(F.col(score_col) * bins).cast("int"), F.lit(bins - 1))
    return scored.groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(score_col).alias("mean_probability"),
        F.avg(F.col(label_col).cast("double")).alias("churn_rate"))
