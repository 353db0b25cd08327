"""Exact per-feature Shapley values of tree-ensemble scores.

The explained game is the one used by path-dependent TreeSHAP (Lundberg,
Erion and Lee, 2018): ``v(S)`` is the sum over trees of the expected leaf
value when splits on features in ``S`` follow the row and every other split
averages its two children weighted by their cover.

For one leaf that game is a product over the distinct features ``f`` on the
leaf's path: a factor ``o_f`` (1 when the row satisfies every split on ``f``
along the path, else 0) when ``f`` is in ``S`` and a factor ``z_f`` (product
of the cover shares of those splits) when it is not. Shapley values are
linear in the game, so the answer is the sum over leaves of the Shapley
values of these small product games. Each leaf's values depend on the row
only through the bit pattern of its ``o_f``, so they are tabulated once per
model (``2^k`` patterns for ``k`` path features) and each row just indexes
the table. The work per row is proportional to the number of leaves times
the path length, and the whole kernel is vectorised over a batch of rows.

The kernel runs inside ``mapInArrow``: Spark partitions the rows, the model
tables travel with the task closure, and no row ever leaves its partition.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapse.operators.trees import TreeModel
from lapse.session import ship_code_by_value

ship_code_by_value()

# A leaf whose path splits on more distinct features than this would need a
# 2^k table; such depths do not occur in boosted trees of a few levels.
MAX_PATH_FEATURES = 20
BLOCK_ROWS = 1024
"""Rows handled at once, so that their comparisons with all splits stay small."""


@dataclass
class LeafTable:
    features: np.ndarray      # model feature index of each distinct path feature (k,)
    conditions: list          # per path feature: list of (inner node slot, goes_left)
    table: np.ndarray         # (2^k, k) Shapley values per pattern


@dataclass
class ShapTables:
    num_features: int
    node_feature: np.ndarray  # feature index of every inner node slot
    node_threshold: np.ndarray
    leaves: list[LeafTable]
    base_value: float


def _product_game_shapley(value: float, z: np.ndarray) -> np.ndarray:
    """Shapley values of v(S) = value * prod_{f in S} o_f * prod_{f not in S} z_f for all o patterns."""
    k = len(z)
    patterns = np.arange(1 << k)
    o = ((patterns[:, None] >> np.arange(k)[None, :]) & 1).astype(float)   # (2^k, k)
    weights = np.array([math.factorial(s) * math.factorial(k - s - 1) / math.factorial(k)
                        for s in range(k)])
    out = np.zeros((1 << k, k))
    for j in range(k):
        coef = np.zeros((1 << k, k))
        coef[:, 0] = 1.0
        for i in range(k):
            if i == j:
                continue
            shifted = np.zeros_like(coef)
            shifted[:, 1:] = coef[:, :-1]
            coef = coef * z[i] + shifted * o[:, i:i + 1]
        out[:, j] = value * (o[:, j] - z[j]) * (coef @ weights)
    return out


def build_tables(model: TreeModel) -> ShapTables:
    """Tabulate every leaf of the model once."""
    index = {f: i for i, f in enumerate(model.features)}
    slot_feature, slot_threshold, leaves = [], [], []
    base = 0.0
    for nodes in model.trees:
        slot_of = {}
        for nid, n in nodes.items():
            if not n.is_leaf:
                slot_of[nid] = len(slot_feature)
                slot_feature.append(index.get(n.feature, -1))
                slot_threshold.append(float(n.threshold))
        stack = [(0, [])]
        while stack:
            nid, path = stack.pop()
            n = nodes[nid]
            if n.is_leaf:
                order, z, conds = [], {}, {}
                for feat, slot, left, share in path:
                    if feat not in z:
                        order.append(feat)
                        z[feat], conds[feat] = 1.0, []
                    z[feat] *= share
                    conds[feat].append((slot, left))
                zero = np.array([z[f] for f in order])
                base += float(n.leaf_value) * float(np.prod(zero)) if len(order) else float(n.leaf_value)
                # Features outside the model's list are constant 0 inputs; they
                # still shape the game and are kept under index -1.
                if len(order) > MAX_PATH_FEATURES:
                    raise ValueError(f"leaf path with {len(order)} distinct features")
                leaves.append(LeafTable(
                    np.array([index.get(f, -1) if isinstance(f, str) else f for f in order]),
                    [conds[f] for f in order],
                    _product_game_shapley(float(n.leaf_value), zero)))
                continue
            lc, rc = nodes[n.left].cover, nodes[n.right].cover
            tot = lc + rc
            ls, rs = (lc / tot, rc / tot) if tot > 0 else (0.5, 0.5)
            slot = slot_of[nid]
            stack.append((n.left, path + [(n.feature, slot, True, ls)]))
            stack.append((n.right, path + [(n.feature, slot, False, rs)]))
    return ShapTables(len(model.features), np.array(slot_feature, dtype=np.int64),
                      np.array(slot_threshold), leaves, base)


def shap_matrix(tables: ShapTables, x: np.ndarray) -> np.ndarray:
    """Shapley values (n, F) for a float matrix x (n, F) in model feature order."""
    parts = [_shap_block(tables, x[lo:lo + BLOCK_ROWS]) for lo in range(0, len(x), BLOCK_ROWS)]
    return np.concatenate(parts) if parts else np.zeros((0, tables.num_features))


def _shap_block(tables: ShapTables, x: np.ndarray) -> np.ndarray:
    """The values of a few rows; every array has the rows last, so that each step reads memory in order."""
    n = x.shape[0]
    xf = np.concatenate([x.T, np.zeros((1, n))])         # index -1 reads the row of zeros
    sides = {True: xf[tables.node_feature] <= tables.node_threshold[:, None]}      # (slots, n)
    sides[False] = ~sides[True]
    phi = np.zeros((tables.num_features + 1, n))
    for leaf in tables.leaves:
        pattern = np.zeros(n, dtype=np.int64)
        for j, conds in enumerate(leaf.conditions):
            (slot, left), *more = conds
            ok = sides[left][slot]
            for slot, left in more:
                ok = ok & sides[left][slot]
            pattern += ok * np.int64(1 << j)
        for f, impacts in zip(leaf.features.tolist(), leaf.table.T, strict=True):
            phi[f] += impacts.take(pattern)
    return phi[:tables.num_features].T


def margin_matrix(tables: ShapTables, model: TreeModel, x: np.ndarray) -> np.ndarray:
    """Sum of reached leaf values per row, evaluated in NumPy (used to check additivity)."""
    index = {f: i for i, f in enumerate(model.features)}
    out = np.zeros(x.shape[0])
    for nodes in model.trees:
        cur = np.zeros(x.shape[0], dtype=np.int64)
        active = np.ones(x.shape[0], dtype=bool)
        while active.any():
            for nid in np.unique(cur[active]):
                node = nodes[int(nid)]
                sel = active & (cur == nid)
                if node.is_leaf:
                    out[sel] += node.leaf_value
                    active &= ~sel
                    continue
                col = x[:, index[node.feature]] if node.feature in index else np.zeros(x.shape[0])
                left = col <= node.threshold
                cur[sel & left] = node.left
                cur[sel & ~left] = node.right
    return out


IMPACTS_COLUMN = "impacts"


def with_impacts(df: DataFrame, tables: ShapTables, key_cols: list[str],
                 value_cols: list[str]) -> DataFrame:
    """``key_cols`` plus ``impacts``: array<double> in model feature order.

    ``value_cols`` are the model features in order; NULL is read as 0, the
    same convention as the JVM scorer.
    """
    keyed = df.select(*key_cols, F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0))
                                           for c in value_cols]).alias("_x"))
    key_fields = [f for f in keyed.schema.fields if f.name in key_cols]
    out_schema = T.StructType(key_fields + [T.StructField(IMPACTS_COLUMN, T.ArrayType(T.DoubleType()))])
    width = len(value_cols)

    def run(batches):
        for batch in batches:
            xs = batch.column("_x")
            flat = xs.flatten().to_numpy(zero_copy_only=False).astype(float)
            x = flat.reshape(-1, width) if width else np.zeros((len(batch), 0))
            phi = shap_matrix(tables, x)
            offsets = pa.array(np.arange(0, (len(batch) + 1) * width, width, dtype=np.int32))
            impacts = pa.ListArray.from_arrays(offsets, pa.array(phi.reshape(-1)))
            cols = [batch.column(k) for k in key_cols] + [impacts]
            yield pa.RecordBatch.from_arrays(cols, names=key_cols + [IMPACTS_COLUMN])

    # A stored table of few bytes is read by few tasks, but each row costs a look at every leaf.
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return keyed.repartition(tasks).mapInArrow(run, out_schema)


def top_impacts(impacts_col, model: TreeModel, top_n):
    """Array of (feature, impact): descending |impact|, ties by feature order, first top_n, rounded after."""
    names = F.array(*[F.lit(f) for f in model.features])
    idx = F.sequence(F.lit(0), F.size(impacts_col) - 1)
    entries = F.transform(idx, lambda i: F.struct(
        (-F.abs(impacts_col[i])).alias("k"), i.alias("i"), names[i].alias("feature"),
        impacts_col[i].alias("impact")))
    top = F.slice(F.array_sort(entries), 1, top_n)
    return F.transform(top, lambda e: F.struct(e["feature"].alias("feature"),
                                               F.bround(e["impact"], 4).alias("impact")))
