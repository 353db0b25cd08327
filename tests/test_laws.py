"""Whole-table laws that tie jobs together, on the sf0.01 tables."""

import pytest

from lapse.plans import history, scoring, training


def test_quarantine_and_kept_rows_partition_all_payments(spark, sf001):
    from lapse.sources.tables import read_table
    all_rows = {r.line_no for r in read_table(spark, sf001, "transactions").select("line_no").collect()}
    kept = {r.line_no for r in history.dedup_transactions(spark, sf001).select("line_no").collect()}
    quarantined = [r.line_no for r in history.transaction_quarantine(spark, sf001).select("line_no").collect()]
    assert len(quarantined) == len(set(quarantined))
    assert kept.isdisjoint(quarantined) and kept | set(quarantined) == all_rows


def test_roc_area_and_approximate_auc_match_exact_auc(spark, sf001):
    exact = scoring.fixed_model_evaluation(spark, sf001).first().roc_auc
    pts = sorted((r.fpr, r.tpr) for r in scoring.roc_curve_points(spark, sf001).collect())
    pts = [(0.0, 0.0)] + pts
    area = sum((x2 - x1) * (y1 + y2) / 2 for (x1, y1), (x2, y2) in zip(pts, pts[1:]))
    assert area == pytest.approx(exact, abs=1e-12)
    assert abs(scoring.approx_roc_auc(spark, sf001).first().roc_auc - exact) <= 0.005


def test_confusion_counts_cover_every_label(spark, sf001):
    c = scoring.confusion_at_threshold(spark, sf001).first()
    ev = scoring.fixed_model_evaluation(spark, sf001).first()
    assert c.true_positives + c.false_positives + c.true_negatives + c.false_negatives == ev.rows
    assert c.true_positives + c.false_negatives == ev.positives


def test_fold_sizes_sum_to_labels(spark, sf001):
    folds = training.stratified_folds(spark, sf001)
    sizes = [r["count"] for r in folds.groupBy("fold").count().collect()]
    assert sum(sizes) == folds.count() and max(sizes) - min(sizes) <= 2


def test_shapley_impacts_add_up_to_stored_scores(spark, sf001):
    import math

    from lapse.operators import shap as SH
    model = scoring.stored_model(spark, sf001)
    base = SH.build_tables(model).base_value
    sums = {}
    for r in scoring.shap_values(spark, sf001).collect():
        sums[r.msno] = sums.get(r.msno, 0.0) + r.impact
    for r in scoring.score_feature_table(spark, sf001).collect():
        p = r.churn_probability
        assert base + sums[r.msno] == pytest.approx(math.log(p / (1 - p)), abs=1e-6)


def test_cohort_build_differs_from_full_build_only_in_usage(spark, sf001):
    from lapse.operators import sampling as S
    from lapse.plans import features
    from lapse.sources.feature_store import USAGE_COLUMNS
    full = {r.msno: r.asDict() for r in features.build_subscriber_features_full(spark, sf001).collect()}
    shipped = {r.msno: r.asDict() for r in features.build_subscriber_features(spark, sf001).collect()}
    cohort = {r.msno for r in features.sample_cohort(spark, sf001).collect()}
    assert set(full) == set(shipped) and len(cohort) == S.cohort_size(len(full), 0.1)
    for msno, row in shipped.items():
        for col, value in row.items():
            if col in USAGE_COLUMNS:
                assert value == (full[msno][col] if msno in cohort else 0), (msno, col)
            else:
                assert value == full[msno][col], (msno, col)
