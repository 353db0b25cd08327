"""Tree scoring, exact Shapley values and metrics on small made-up models and rows."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapse.operators import metrics as MX
from lapse.operators import shap as SH
from lapse.operators import trees as TR
from lapse.sources.tables import SCHEMAS, read_table

# The two-tree example model: feature order last_is_auto_renew, cancel_count, tenure_days.
FIXED_NODES = [
    (0, 0, "last_is_auto_renew", 0.5, 1, 4, None, 100.0),
    (0, 1, "cancel_count", 0.5, 2, 3, None, 30.0),
    (0, 2, None, None, None, None, 0.5, 20.0),
    (0, 3, None, None, None, None, 2.0, 10.0),
    (0, 4, None, None, None, None, -2.0, 70.0),
    (1, 0, "tenure_days", 1000.0, 1, 2, None, 100.0),
    (1, 1, None, None, None, None, 0.5, 25.0),
    (1, 2, None, None, None, None, -0.5, 75.0),
]
FIXED_FEATURES = ["last_is_auto_renew", "cancel_count", "tenure_days"]


def fixed_model(spark):
    trees = spark.createDataFrame(FIXED_NODES, SCHEMAS["model_trees"])
    feats = spark.createDataFrame(list(enumerate(FIXED_FEATURES)), SCHEMAS["model_features"])
    return TR.load_model(trees, feats)


def brute_force_shapley(model, x):
    """Shapley values of the cover-weighted conditional-expectation game, by enumeration."""
    feats = model.features
    k = len(feats)

    def v(subset):
        total = 0.0
        for nodes in model.trees:
            def walk(nid):
                n = nodes[nid]
                if n.is_leaf:
                    return n.leaf_value
                if n.feature in subset:
                    val = x[feats.index(n.feature)] if n.feature in feats else 0.0
                    return walk(n.left if val <= n.threshold else n.right)
                lc, rc = nodes[n.left].cover, nodes[n.right].cover
                return (lc * walk(n.left) + rc * walk(n.right)) / (lc + rc)
            total += walk(0)
        return total

    phi = []
    for i, f in enumerate(feats):
        others = [g for g in feats if g != f]
        s = 0.0
        for r in range(len(others) + 1):
            for sub in itertools.combinations(others, r):
                w = math.factorial(r) * math.factorial(k - r - 1) / math.factorial(k)
                s += w * (v(set(sub) | {f}) - v(set(sub)))
        phi.append(s)
    return phi, v(set())


@pytest.mark.parametrize("request_values,margin,impacts", [
    ({}, 1.0, [1.925, -0.325, 0.75]),
    ({"last_is_auto_renew": 1, "tenure_days": 1200}, -2.5, [-0.825, -0.075, -0.25]),
    ({"tenure_days": 1200}, 0.0, [1.925, -0.325, -0.25]),
    ({"cancel_count": 2, "tenure_days": 365}, 2.5, [2.45, 0.65, 0.75]),
])
def test_fixed_model_examples(spark, request_values, margin, impacts):
    model = fixed_model(spark)
    x = np.array([[float(request_values.get(f, 0.0)) for f in FIXED_FEATURES]])
    tables = SH.build_tables(model)
    assert tables.base_value == pytest.approx(-1.35)
    assert SH.shap_matrix(tables, x)[0] == pytest.approx(impacts)
    row = spark.createDataFrame([tuple(float(v) for v in x[0])], ", ".join(f"{f} double" for f in FIXED_FEATURES))
    p = TR.score(row.withColumn("msno", F.lit("r")), model).first().churn_probability
    assert p == pytest.approx(1 / (1 + math.exp(-margin)))


def random_model(spark, seed, n_trees=3, depth=3, features=("a", "b", "c", "d")):
    rng = random.Random(seed)
    rows = []
    for t in range(n_trees):
        counter = itertools.count()

        def grow(d):
            nid = next(counter)
            if d == depth or rng.random() < 0.2:
                rows.append((t, nid, None, None, None, None, rng.uniform(-1, 1), None))
                return nid
            me = len(rows)
            rows.append(None)
            left, right = grow(d + 1), grow(d + 1)
            rows[me] = (t, nid, rng.choice(features), float(rng.randint(0, 4)), left, right, None, None)
            return nid
        grow(0)
    # Leaf covers are random; inner covers are their children's sum.
    by_tree = {}
    for r in rows:
        by_tree.setdefault(r[0], {})[r[1]] = list(r)
    for t, nodes in by_tree.items():
        def cover(nid):
            n = nodes[nid]
            if n[2] is None:
                n[7] = float(rng.randint(1, 50))
            else:
                n[7] = cover(n[4]) + cover(n[5])
            return n[7]
        cover(0)
    flat = [tuple(n) for nodes in by_tree.values() for n in nodes.values()]
    trees = spark.createDataFrame(flat, SCHEMAS["model_trees"])
    feats = spark.createDataFrame(list(enumerate(features)), SCHEMAS["model_features"])
    return TR.load_model(trees, feats)


@pytest.mark.parametrize("seed", range(6))
def test_shapley_equals_brute_force(spark, seed):
    model = random_model(spark, seed)
    tables = SH.build_tables(model)
    rng = np.random.default_rng(seed)
    x = rng.integers(-1, 6, size=(5, 4)).astype(float)
    phi = SH.shap_matrix(tables, x)
    for i in range(len(x)):
        expected, base = brute_force_shapley(model, list(x[i]))
        assert phi[i] == pytest.approx(expected, abs=1e-9)
        assert tables.base_value == pytest.approx(base, abs=1e-9)
        assert base + phi[i].sum() == pytest.approx(SH.margin_matrix(tables, model, x[i:i + 1])[0], abs=1e-9)


def test_impacts_of_a_small_table_are_shared_among_tasks(spark):
    """A table read by one task is explained by several, since each row costs a look at every leaf."""
    stump = {0: TR.Node(0, "a", 0.5, 1, 2, None, 4.0), 1: TR.Node(1, None, None, None, None, -1.0, 1.0), 2: TR.Node(2, None, None, None, None, 1.0, 3.0)}
    tables = SH.build_tables(TR.TreeModel(["a"], [stump], [0], {}))
    rows = spark.range(0, 400, 1, 1).select("id", (F.col("id") % 2).alias("a"))
    found = SH.with_impacts(rows, tables, ["id"], ["a"]).withColumn("task", F.spark_partition_id()).collect()
    assert len({r.task for r in found}) > 1
    assert {(r.id, r.impacts[0]) for r in found} == {(i, 0.5 if i % 2 else -1.5) for i in range(400)}


def test_numpy_scorer_matches_jvm_scorer(spark, sf0001, monkeypatch):
    model = TR.load_model(read_table(spark, sf0001, "model_trees"), read_table(spark, sf0001, "model_features"))
    rng = np.random.default_rng(1)
    cols = model.features
    rows = [tuple(float(v) for v in rng.normal(0, 1, len(cols)) * 1000) for _ in range(50)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in cols)).withColumn(
        "msno", F.monotonically_increasing_id().cast("string"))
    jvm = {r.msno: r.churn_probability for r in TR.score(df, model).collect()}
    monkeypatch.setattr(TR, "MAX_EXPRESSION_NODES", 0)
    py = {r.msno: r.churn_probability for r in TR.score(df, model).collect()}
    assert jvm == py


def test_malformed_model_is_rejected(spark, odd_dir):
    with pytest.raises(TR.ModelFormatError):
        TR.load_model(read_table(spark, odd_dir, "model_trees"), read_table(spark, odd_dir, "model_features"))


def test_metric_example(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)], "y int, p double")
    r = MX.evaluation(df).first()
    assert r.log_loss == pytest.approx(0.3993, abs=1e-4) and r.roc_auc == pytest.approx(0.875)
    assert r.rows == 4 and r.positives == 2


def test_exact_auc_matches_pairs_and_roc_area(spark, monkeypatch):
    rng = random.Random(3)
    rows = [(rng.random() < 0.3 and 1 or 0, round(rng.random(), 2)) for _ in range(400)]
    df = spark.createDataFrame(rows, "y int, p double")
    pos = [p for y, p in rows if y == 1]
    neg = [p for y, p in rows if y == 0]
    pairs = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg) / (len(pos) * len(neg))
    monkeypatch.setattr(MX, "ROWS_PER_BUCKET", 7)
    assert MX.evaluation(df).first().roc_auc == pytest.approx(pairs, abs=1e-12)
    pts = sorted(((r.fpr, r.tpr) for r in MX.roc_points(df).collect()))
    pts = [(0.0, 0.0)] + pts
    area = sum((x2 - x1) * (y1 + y2) / 2 for (x1, y1), (x2, y2) in zip(pts, pts[1:]))
    assert area == pytest.approx(pairs, abs=1e-12)
    assert MX.approx_auc(df).first().roc_auc == pytest.approx(pairs, abs=0.005)


def test_auc_is_null_without_both_classes(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.5)], "y int, p double")
    assert MX.evaluation(df).first().roc_auc is None
