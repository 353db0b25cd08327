"""Seeded, partition-independent sampling and splits.

Membership depends only on the seed and the key: each key gets the hash
``xxhash64(seed, key)`` and rows are ranked by it. Exact ranks are computed
without a global sort or a single-task window:

1. the hash's top bits name a bucket, so bucket order is hash order;
2. rows per (group, bucket) are counted - a small table, at most
   ``groups x 2^bits`` rows, which is what gets broadcast;
3. a running sum over that small table gives each bucket's offset;
4. each row's rank is its bucket offset plus its position inside the bucket,
   from a window partitioned by (group, bucket).

The bucket count grows with the input so a bucket holds about
``TARGET_BUCKET_ROWS`` rows, and a hash spreads keys evenly over buckets.
At most ``2^MAX_BUCKET_BITS`` buckets per group keeps the broadcast offset
table under about 65,000 rows per group (a few MB) while buckets stay near
150,000 rows even at ten billion keys.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SEED = 42
TARGET_BUCKET_ROWS = 200_000
MAX_BUCKET_BITS = 16


def seeded_hash(key: str, seed: int):
    return F.xxhash64(F.lit(int(seed)).cast("bigint"), F.col(key))


def _bucket_bits(total_rows: int) -> int:
    if total_rows <= TARGET_BUCKET_ROWS:
        return 0
    return min(MAX_BUCKET_BITS, math.ceil(math.log2(total_rows / TARGET_BUCKET_ROWS)))


def hash_rank(df: DataFrame, key: str, seed: int, group_cols=(), total_rows: int | None = None,
              rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col``: 1-based rank of ``key`` by seeded hash within ``group_cols``.

    Ties of the 64-bit hash are broken by the key itself, so ranks are a
    deterministic permutation as long as keys are distinct within a group.
    """
    group_cols = list(group_cols)
    if total_rows is None:
        total_rows = df.count()
    bits = _bucket_bits(total_rows)
    h = seeded_hash(key, seed)
    hashed = df.withColumn("_h", h).withColumn(
        "_b", F.shiftright(F.col("_h"), 64 - bits) if bits else F.lit(0).cast("bigint"))
    counts = hashed.groupBy(*group_cols, "_b").agg(F.count(F.lit(1)).alias("_n"))
    w_off = (Window.partitionBy(*group_cols).orderBy("_b")
             .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(*group_cols, "_b",
                            F.coalesce(F.sum("_n").over(w_off), F.lit(0)).alias("_off"))
    w_in = Window.partitionBy(*group_cols, "_b").orderBy("_h", key)
    ranked = (hashed.join(F.broadcast(offsets), [*group_cols, "_b"], "inner")
              .withColumn(rank_col, (F.col("_off") + F.row_number().over(w_in)).cast("bigint")))
    return ranked.drop("_h", "_b", "_off")


def round_half_even(x: float) -> int:
    """Python's round: halves go to the even neighbour (99.5 -> 100, 100.5 -> 100)."""
    return int(round(x))


def cohort_size(n: int, fraction: float) -> int:
    return round_half_even(fraction * n)


def sample_cohort(labels: DataFrame, fraction: float = 0.1, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly ``round(fraction x N)`` distinct subscribers, every subset equally likely."""
    ids = labels.select("msno").where(F.col("msno").isNotNull()).distinct()
    if fraction >= 1.0:
        return ids
    n = ids.count()
    take = cohort_size(n, fraction)
    return hash_rank(ids, "msno", seed, total_rows=n).where(F.col("rank") <= take).select("msno")


def approx_cohort_sample(labels: DataFrame, fraction: float = 0.1,
                         seed: int = DEFAULT_SEED) -> DataFrame:
    """Each distinct subscriber kept independently with probability ``fraction``.

    The draw is the seeded hash mapped onto [0, 1), so it needs no count, no
    shuffle beyond the distinct, and no knowledge of the partitioning.
    """
    u = (F.shiftrightunsigned(seeded_hash("msno", seed), 11).cast("double")
         / F.lit(float(1 << 53)))
    return labels.select("msno").where(F.col("msno").isNotNull()).distinct().where(u < F.lit(fraction))


def class_counts(labels: DataFrame, label_col: str = "is_churn") -> dict[int, int]:
    """Rows per class; one small row per class reaches the driver."""
    return {r[label_col]: r["n"] for r in
            labels.groupBy(label_col).agg(F.count(F.lit(1)).alias("n")).collect()}


def stratified_quotas(counts: dict[int, int], total_take: int) -> dict[int, int]:
    """Split ``total_take`` over classes in proportion, largest remainder first.

    Each class gets floor or ceil of its proportional share; the shares sum to
    ``total_take``. Remainder ties go to the larger class, then the smaller label.
    """
    n = sum(counts.values())
    exact = {c: total_take * k / n for c, k in counts.items()}
    quota = {c: math.floor(v) for c, v in exact.items()}
    left = total_take - sum(quota.values())
    order = sorted(counts, key=lambda c: (-(exact[c] - quota[c]), -counts[c], c))
    for c in order[:left]:
        quota[c] += 1
    return quota


def stratified_holdout(labels: DataFrame, test_share: float = 0.2, seed: int = DEFAULT_SEED,
                       label_col: str = "is_churn") -> DataFrame:
    """Add ``is_valid``: exactly ``ceil(test_share x N)`` rows, shared by class in proportion."""
    counts = class_counts(labels, label_col)
    n = sum(counts.values())
    quotas = stratified_quotas(counts, math.ceil(test_share * n))
    ranked = hash_rank(labels, "msno", seed, group_cols=[label_col], total_rows=n)
    quota_col = F.create_map(*[x for c, q in quotas.items() for x in (F.lit(c), F.lit(q))])
    return ranked.withColumn("is_valid", F.col("rank") <= quota_col[F.col(label_col)]).drop("rank")


def stratified_folds(labels: DataFrame, k: int = 5, seed: int = DEFAULT_SEED,
                     label_col: str = "is_churn") -> DataFrame:
    """Add ``fold`` in 1..k; within each class fold sizes differ by at most one."""
    ranked = hash_rank(labels, "msno", seed, group_cols=[label_col])
    return ranked.withColumn("fold", (((F.col("rank") - 1) % k) + 1).cast("int")).drop("rank")


def class_weights(labels: DataFrame, label_col: str = "is_churn") -> DataFrame:
    """Majority class weighs 1, minority weighs majority rows / minority rows."""
    counts = labels.groupBy(label_col).agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy()
    return counts.select(
        label_col, "rows",
        (F.max("rows").over(w) / F.col("rows")).cast("double").alias("weight"))
