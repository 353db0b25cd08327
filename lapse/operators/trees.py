"""Boosted-tree models held as node tables, and JVM-side scoring.

A model is a node table (one row per node: tree_id, node_id, feature,
threshold, left_child, right_child, leaf_value, cover) plus the ordered
feature list. A row goes left when its value is at most the threshold; leaf
values are log-odds and the score is the sigmoid of their sum over trees.

The node table is small and of fixed size for a given model; it is collected
once (after a size check) and compiled into one nested ``CASE WHEN`` per
tree. Scoring is then a projection: no Python worker, no shuffle, and the
expression runs inside whole-stage code generation.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

import numpy as np

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapse.functions.numeric import sigmoid
from lapse.session import ship_code_by_value

ship_code_by_value()

# Largest node table collected to build a scoring plan (1,000 trees of 2,047 nodes).
MAX_MODEL_NODES = 2_048_000
MAX_MODEL_FEATURES = 100_000
# Models up to this many nodes score as JVM expressions; larger ones score in a
# vectorised NumPy kernel, since a very large expression is costly to plan and
# to ship with every task.
MAX_EXPRESSION_NODES = 12_000
DECISION_THRESHOLD = 0.5


class ModelFormatError(ValueError):
    """The node table does not describe a set of binary trees."""


@dataclass
class Node:
    node_id: int
    feature: str | None
    threshold: float | None
    left: int | None
    right: int | None
    leaf_value: float | None
    cover: float

    @property
    def is_leaf(self) -> bool:
        return self.feature is None


@dataclass
class TreeModel:
    features: list[str]
    trees: list[dict[int, Node]]
    tree_ids: list[int]
    # Categorical inputs: feature name -> ordered levels; the model sees the level's index.
    categorical: dict[str, list[str]] = field(default_factory=dict)

    @property
    def num_nodes(self) -> int:
        return sum(len(t) for t in self.trees)


def _check_tree(tid: int, nodes: dict[int, Node]) -> None:
    if 0 not in nodes:
        raise ModelFormatError(f"tree {tid} has no root node 0")
    seen, stack = set(), [0]
    while stack:
        nid = stack.pop()
        if nid in seen:
            raise ModelFormatError(f"tree {tid} reaches node {nid} twice")
        seen.add(nid)
        n = nodes[nid]
        if n.is_leaf:
            if n.leaf_value is None:
                raise ModelFormatError(f"tree {tid} leaf {nid} has no leaf_value")
            continue
        if n.threshold is None or n.left is None or n.right is None:
            raise ModelFormatError(f"tree {tid} inner node {nid} lacks a threshold or a child")
        for c in (n.left, n.right):
            if c not in nodes:
                raise ModelFormatError(f"tree {tid} node {nid} points to missing node {c}")
            stack.append(c)


def load_model(trees_df: DataFrame, features_df: DataFrame,
               categorical: dict[str, list[str]] | None = None) -> TreeModel:
    """Collect and validate a node table and its ordered feature list."""
    # One bounded collect: a copy of a (tree_id, node_id) row overwrites itself below.
    rows = trees_df.limit(MAX_MODEL_NODES + 1).collect()
    if len(rows) > MAX_MODEL_NODES:
        raise ModelFormatError(f"model has more than {MAX_MODEL_NODES} nodes")
    feats = load_feature_list(features_df)
    by_tree: dict[int, dict[int, Node]] = {}
    for r in rows:
        if r["tree_id"] is None or r["node_id"] is None:
            raise ModelFormatError("node without tree_id or node_id")
        by_tree.setdefault(r["tree_id"], {})[r["node_id"]] = Node(
            r["node_id"], r["feature"], r["threshold"], r["left_child"], r["right_child"],
            r["leaf_value"], float(r["cover"] or 0.0))
    tree_ids = sorted(by_tree)
    for tid in tree_ids:
        _check_tree(tid, by_tree[tid])
    return TreeModel(feats, [by_tree[t] for t in tree_ids], tree_ids, dict(categorical or {}))


def load_feature_list(features_df: DataFrame) -> list[str]:
    """The model's feature names in feature_index order (a bounded collect)."""
    frows = features_df.limit(MAX_MODEL_FEATURES + 1).collect()
    if len(frows) > MAX_MODEL_FEATURES:
        raise ModelFormatError(f"model lists more than {MAX_MODEL_FEATURES} features")
    return [r["feature"] for r in sorted(frows, key=lambda r: r["feature_index"])]


def read_model(spark: SparkSession, trees_path: str, features_path: str) -> TreeModel:
    from lapse.sources.tables import conform
    return load_model(conform(spark.read.parquet(trees_path), "model_trees"),
                      conform(spark.read.parquet(features_path), "model_features"))


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_double(v: float) -> str:
    """A double literal that parses back to exactly ``v``."""
    v = float(v)
    if v != v or v in (float("inf"), float("-inf")):
        return f"CAST('{v!r}' AS DOUBLE)".replace("inf", "Infinity").replace("nan", "NaN")
    return f"{v!r}D"


def feature_value_sql(model: TreeModel, name: str, available: set[str] | None) -> str:
    """SQL of the model's view of one input: numeric as double, categorical as level index, absent as 0."""
    if available is not None and name not in available:
        return "0.0D"
    if name in model.categorical:
        levels = model.categorical[name]
        pairs = ", ".join(f"{sql_string(lv)}, {sql_double(i)}" for i, lv in enumerate(levels))
        fallback = float(levels.index("unknown")) if "unknown" in levels else -1.0
        return f"coalesce(map({pairs})[{_quote(name)}], {sql_double(fallback)})"
    return f"coalesce(CAST({_quote(name)} AS DOUBLE), 0.0D)"


def feature_value(model: TreeModel, name: str, available: set[str] | None) -> Column:
    return F.expr(feature_value_sql(model, name, available))


def _tree_sql(nodes: dict[int, Node], values: dict[str, str]) -> str:
    def build(nid: int) -> str:
        n = nodes[nid]
        if n.is_leaf:
            return sql_double(n.leaf_value)
        return (f"CASE WHEN {values[n.feature]} <= {sql_double(n.threshold)} "
                f"THEN {build(n.left)} ELSE {build(n.right)} END")
    return build(0)


def margin_sql(model: TreeModel, available: set[str] | None = None, value_sql=None,
               num_trees: int | None = None) -> str:
    """SQL of the sum of reached leaf values over the first ``num_trees`` trees, in tree order.

    The sum is ((t0 + t1) + t2) + ..., written with ``aggregate`` so the
    expression stays flat: tree order is the definition of the margin, and a
    chain of 1,000 additions would overflow the planner's stack.
    ``value_sql(name)`` overrides how a feature is read, e.g. from a map.
    """
    used = {n.feature for t in model.trees for n in t.values() if not n.is_leaf}
    values = {f: (value_sql(f) if value_sql else feature_value_sql(model, f, available)) for f in used}
    trees = model.trees if num_trees is None else model.trees[:num_trees]
    parts = [_tree_sql(t, values) for t in trees]
    if not parts:
        return "0.0D"
    if len(parts) == 1:
        return parts[0]
    return f"aggregate(array({', '.join(parts)}), 0.0D, (acc, x) -> acc + x)"


def margin_expr(model: TreeModel, available: set[str] | None = None, value_sql=None,
                num_trees: int | None = None) -> Column:
    """The margin as one Column, parsed from SQL text in a single call."""
    return F.expr(margin_sql(model, available, value_sql, num_trees))


def score(df: DataFrame, model: TreeModel, keep=("msno",), value_sql=None) -> DataFrame:
    """``keep`` columns plus churn_probability and churn_prediction for every row.

    Each feature is read once for a row, not at every node that asks for it. ``value_sql(name)``
    overrides how it is read, e.g. from a map.
    """
    present = set(df.columns)
    large = model.num_nodes > MAX_EXPRESSION_NODES
    used = {n.feature for t in model.trees for n in t.values() if not n.is_leaf}
    columns = {f: f"_f{i}" for i, f in enumerate(model.features if large else sorted(used))}
    staged = df.select(*keep, *[F.expr(value_sql(f) if value_sql else feature_value_sql(model, f, present)).alias(c)
                                for f, c in columns.items()])
    if large:
        scored, p = margin_batches(staged, model, list(keep), list(columns.values())), sigmoid(F.col("_margin"))
    else:
        scored, p = staged, sigmoid(margin_expr(model, value_sql=columns.get))
    return scored.select(*keep, p.alias("churn_probability")).withColumn(
        "churn_prediction", (F.col("churn_probability") >= DECISION_THRESHOLD).cast("int"))


@dataclass
class _Arrays:
    """A tree as flat arrays, for the NumPy scorer: the root comes first, a right child follows its left one."""
    feature: np.ndarray     # model feature index; at leaves, and for unknown features, one beyond the last
    threshold: np.ndarray   # infinite at leaves, which lead to themselves
    left: np.ndarray
    value: np.ndarray       # leaf value (0 at inner nodes)
    depth: int


def _arrays(model: TreeModel) -> list[_Arrays]:
    index = {f: i for i, f in enumerate(model.features)}
    trees = []
    for nodes in model.trees:
        order, left = [0], []
        for nid in order:       # grows while it is read
            n = nodes[nid]
            left.append(len(left) if n.is_leaf else len(order))
            if not n.is_leaf:
                order += [n.left, n.right]
        placed = [nodes[nid] for nid in order]
        trees.append(_Arrays(np.array([index.get(n.feature, len(model.features)) for n in placed]),
                             np.array([np.inf if n.is_leaf else float(n.threshold) for n in placed]), np.array(left),
                             np.array([float(n.leaf_value) if n.is_leaf else 0.0 for n in placed]), tree_depth(nodes)))
    return trees


def margins(trees: list[_Arrays], x: np.ndarray) -> np.ndarray:
    """Sum of reached leaf values per row, accumulated tree by tree from 0.0."""
    n = x.shape[0]
    values = np.append(x.T.reshape(-1), np.zeros(n))    # column by column; unknown features read 0
    rows, out = np.arange(n), np.zeros(n)
    for t in trees:
        first, node = t.feature * n, np.zeros(n, np.int64)
        for _ in range(t.depth):
            node = t.left.take(node) + ~(values.take(first.take(node) + rows) <= t.threshold.take(node))
        out += t.value.take(node)
    return out


def margin_batches(df: DataFrame, model: TreeModel, keep: list[str], value_cols: list[str]) -> DataFrame:
    """``keep`` plus ``_margin`` computed by the NumPy scorer inside ``mapInArrow``."""
    import pyarrow as pa
    trees = _arrays(model)
    out_schema = T.StructType([f for f in df.schema.fields if f.name in keep]
                              + [T.StructField("_margin", T.DoubleType())])

    def run(batches):
        for batch in batches:
            x = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False).astype(float)
                                 for c in value_cols]) if value_cols else np.zeros((len(batch), 0))
            m = margins(trees, x) if len(batch) else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column(k) for k in keep] + [pa.array(m)],
                                             names=keep + ["_margin"])

    return df.mapInArrow(run, out_schema)


# ------------------------------------------------------------------ model facts


def node_table(model: TreeModel) -> list[tuple]:
    rows = []
    for tid, nodes in zip(model.tree_ids, model.trees):
        for n in sorted(nodes.values(), key=lambda x: x.node_id):
            rows.append((tid, n.node_id, n.feature, n.threshold, n.left, n.right, n.leaf_value, n.cover))
    return rows


def model_version(model: TreeModel) -> str:
    """A name that changes with the model's trees or features."""
    return "trees-" + hashlib.sha256(repr((model.features, node_table(model))).encode()).hexdigest()[:16]


NODE_SCHEMA = T.StructType([
    T.StructField("tree_id", T.IntegerType()), T.StructField("node_id", T.IntegerType()),
    T.StructField("feature", T.StringType()), T.StructField("threshold", T.DoubleType()),
    T.StructField("left_child", T.IntegerType()), T.StructField("right_child", T.IntegerType()),
    T.StructField("leaf_value", T.DoubleType()), T.StructField("cover", T.DoubleType()),
])


def tree_depth(nodes: dict[int, Node]) -> int:
    depth, stack = 0, [(0, 0)]
    while stack:
        nid, d = stack.pop()
        n = nodes[nid]
        if n.is_leaf:
            depth = max(depth, d)
        else:
            stack += [(n.left, d + 1), (n.right, d + 1)]
    return depth


def expected_value(nodes: dict[int, Node]) -> float:
    """Cover-weighted mean leaf value: the tree's output when no feature is known."""
    leaves = [n for n in nodes.values() if n.is_leaf]
    total = sum(n.cover for n in leaves)
    if total <= 0:
        return sum(n.leaf_value for n in leaves) / len(leaves)
    return sum(n.leaf_value * n.cover for n in leaves) / total


def base_value(model: TreeModel) -> float:
    return sum(expected_value(t) for t in model.trees)


def split_importance(trees_df: DataFrame, features_df: DataFrame, top: int = 20) -> DataFrame:
    """Top features by number of inner nodes splitting on them; unused features omitted.

    The count is an aggregation over the node table; ranking touches at most
    one row per model feature.
    """
    counts = (trees_df.dropDuplicates(["tree_id", "node_id"]).where(F.col("feature").isNotNull())
              .groupBy("feature").agg(F.count(F.lit(1)).alias("split_count")))
    ranked = counts.join(features_df.select("feature", "feature_index"), "feature", "inner")
    from pyspark.sql import Window
    w = Window.orderBy(F.desc("split_count"), F.asc("feature_index"))
    return (ranked.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= top)
            .select("rank", "feature", F.col("split_count").cast("bigint")))
