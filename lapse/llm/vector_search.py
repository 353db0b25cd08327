"""Exact top-k search by inner product with a pivot table.

The distances of every vector to a few pivots are computed once. For a query the
triangle inequality turns them into a lower bound on its distance to each candidate,
and with the lengths of both vectors into an upper bound on their inner product.
Candidates are evaluated in the order of that bound until none left can enter the
top k, so the result is exact.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIVOTS = 32
CANDIDATE_BLOCK, QUERY_BLOCK = 8192, 2048
"""Rows of each side that one task compares at a time; they bound its memory."""
_STEP = 512


def quantised(embedding: Column, scale: int = 1024) -> Column:
    """Each component times ``scale``, rounded down; null if any is missing or not finite."""
    ok = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(ok & (F.size(embedding) > 0), F.transform(embedding, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("double")))


def _distances(vectors: np.ndarray, norms: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(norms[:, None] + (pivots * pivots).sum(1) - 2 * vectors @ pivots.T, 0))


def best_in_block(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best candidates of one block for each query; both have id, vector, norm, far (distances to the pivots)."""
    ids, norms = candidates["id"].to_numpy(), candidates["norm"].to_numpy()
    vectors, far = np.stack(candidates["vector"].to_numpy()), np.stack(candidates["far"].to_numpy()).T.copy()
    found = []
    for query, vector, norm, away in zip(queries["id"], queries["vector"], queries["norm"], queries["far"], strict=True):
        apart = np.abs(far - away[:, None]).max(0)
        bound = (norm + norms - apart * apart) / 2
        bound += 0.5 + 1e-9 * (norm + norms)  # for rounding
        order = np.argsort(-bound)
        best_ids, best = np.empty(0, ids.dtype), np.empty(0)
        for at in range(0, len(order), _STEP):
            if len(best) >= k and bound[order[at]] < best[k - 1]:
                break
            part = order[at:at + _STEP]
            part = part[ids[part] != query]
            best_ids, best = np.append(best_ids, ids[part]), np.append(best, vectors[part] @ vector)
            top = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[top], best[top]
        found.append(pd.DataFrame({"query_id": query, "id": best_ids, "score": best.astype(np.int64)}))
    return pd.concat(found)


def top_k(vectors: DataFrame, is_query: Column, id_column: str = "vec_id", vector_column: str = "embedding",
          k: int = 10, scale: int = 1024) -> DataFrame:
    """For each query row the k other rows of highest integer inner product, ties to the smaller id.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``. Vectors that are null, empty, or
    hold a null or non-finite component take no part, nor do rows without id. Only vectors
    of the query's own length are candidates. A repeated id is a candidate once for each row.

    Both sides are cut into blocks of bounded size and every pair of blocks is one task's
    work; each returns k rows per query, of which the best k remain.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), quantised(F.col(vector_column), scale).alias("vector"),
                          is_query.alias("is_query")).where("id is not null and vector is not null").withColumn("width", F.size("vector"))
    counts = {r["width"]: (r["n"], r["q"], r["pivots"]) for r in rows.groupBy("width").agg(
        F.count("*").alias("n"), F.count_if("is_query").alias("q"),
        F.array(*[F.min_by("vector", F.xxhash64("id", F.lit(i))) for i in range(PIVOTS)]).alias("pivots")).collect()}
    pivots = {w: np.unique(np.array(p), axis=0) for w, (_, _, p) in counts.items()}
    blocks = sum(n for n, _, _ in counts.values()) // CANDIDATE_BLOCK + 1
    query_blocks = sum(q for _, q, _ in counts.values()) // QUERY_BLOCK + 1

    def add_distances(parts):
        for part in parts:
            for width, group in part.groupby("width"):
                own = np.stack(group["vector"].to_numpy())
                norms = (own * own).sum(1)
                yield group.assign(norm=norms, far=list(_distances(own, norms, pivots[width])))

    table = rows.mapInPandas(add_distances, "id long, vector array<double>, is_query boolean, width int, norm double, far array<double>")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    left = table.where("is_query").withColumn("query_block", own(query_blocks)).withColumn("block", every(blocks))
    right = table.withColumn("block", own(blocks)).withColumn("query_block", every(query_blocks))

    def compare(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or candidates.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        return best_in_block(queries, candidates, k)

    keys = ["width", "query_block", "block"]
    found = left.groupBy(keys).cogroup(right.groupBy(keys)).applyInPandas(compare, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias("vec_id"), "score")
