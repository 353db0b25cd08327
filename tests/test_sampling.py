"""Seeded cohorts and splits: exact sizes, balance, and independence from partitioning."""

import math

from pyspark.sql import functions as F

from lapse.operators import sampling as S
from lapse.sources.tables import read_table


def test_round_half_even():
    assert S.cohort_size(995, 0.1) == 100
    assert S.cohort_size(1005, 0.1) == 100
    assert S.cohort_size(1015, 0.1) == 102


def test_cohort_exact_and_partition_independent(spark, sf001):
    labels = read_table(spark, sf001, "churn_labels")
    n = labels.count()
    a = {r.msno for r in S.sample_cohort(labels, 0.1, 42).collect()}
    b = {r.msno for r in S.sample_cohort(labels.repartition(7), 0.1, 42).collect()}
    c = {r.msno for r in S.sample_cohort(labels, 0.1, 7).collect()}
    assert len(a) == S.cohort_size(n, 0.1) and a == b and a != c
    assert len({r.msno for r in S.sample_cohort(labels, 1.0, 42).collect()}) == n


def test_hash_rank_is_a_permutation_with_many_buckets(spark, sf001, monkeypatch):
    labels = read_table(spark, sf001, "churn_labels")
    monkeypatch.setattr(S, "TARGET_BUCKET_ROWS", 16)
    ranked = S.hash_rank(labels, "msno", 42, group_cols=["is_churn"])
    monkeypatch.setattr(S, "TARGET_BUCKET_ROWS", 10 ** 9)
    single = S.hash_rank(labels, "msno", 42, group_cols=["is_churn"])
    got = {(r.msno, r["rank"]) for r in ranked.collect()}
    assert got == {(r.msno, r["rank"]) for r in single.collect()}
    for cls in (0, 1):
        ranks = sorted(r["rank"] for r in ranked.where(F.col("is_churn") == cls).collect())
        assert ranks == list(range(1, len(ranks) + 1))


def test_stratified_holdout_sizes(spark, sf001):
    labels = read_table(spark, sf001, "churn_labels")
    counts = S.class_counts(labels)
    n = sum(counts.values())
    split = S.stratified_holdout(labels, 0.2, 42)
    valid = {r.is_churn: r["count"] for r in split.where("is_valid").groupBy("is_churn").count().collect()}
    total = math.ceil(0.2 * n)
    assert sum(valid.values()) == total
    for c, k in counts.items():
        assert valid[c] in (math.floor(total * k / n), math.ceil(total * k / n))
    again = S.stratified_holdout(labels.repartition(5), 0.2, 42)
    assert {r.msno for r in split.where("is_valid").collect()} == {r.msno for r in again.where("is_valid").collect()}


def test_stratified_folds_balanced(spark, sf001):
    labels = read_table(spark, sf001, "churn_labels")
    folds = S.stratified_folds(labels, 5, 42)
    for cls in (0, 1):
        sizes = [r["count"] for r in folds.where(F.col("is_churn") == cls).groupBy("fold").count().collect()]
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1


def test_quotas_sum_and_bounds():
    q = S.stratified_quotas({0: 878, 1: 117}, 199)
    assert sum(q.values()) == 199
    assert q[1] in (23, 24)


def test_approx_cohort_within_bounds(spark, sf001):
    labels = read_table(spark, sf001, "churn_labels")
    n = labels.count()
    k = S.approx_cohort_sample(labels, 0.1, 42).count()
    assert abs(k - 0.1 * n) <= 4 * math.sqrt(n * 0.1 * 0.9)
    assert k == S.approx_cohort_sample(labels.repartition(3), 0.1, 42).count()


def test_class_weights(spark):
    df = spark.createDataFrame([(0,)] * 6 + [(1,)] * 2, "is_churn int")
    got = {r.is_churn: (r.rows, r.weight) for r in S.class_weights(df).collect()}
    assert got == {0: (6, 1.0), 1: (2, 3.0)}
