"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from lapse.session import cut_lineage

SMALL_ROWS = 1 << 17
"""Tables of a few numbers a row count as small up to this size: a few megabytes."""


def settled(df: DataFrame, **measures: Column) -> tuple[DataFrame, dict]:
    """Cut the lineage; also returns the number of ``rows`` and other aggregates, taken on the way."""
    seen = Observation()
    counted = df.observe(seen, F.count(F.lit(1)).alias("rows"), *[c.alias(name) for name, c in measures.items()])
    done = cut_lineage(counted)
    return fewer(done, seen.get["rows"]), seen.get


def fewer(df: DataFrame, rows: int) -> DataFrame:
    """The table in one partition if it is small, so that steps over it start no tasks and files for nothing."""
    return df.coalesce(1) if rows <= SMALL_ROWS else df


def least_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The linked nodes, ascending, and the least node that each can reach."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b, root = ends[:len(a)], ends[len(a):], np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return nodes, nodes[root]


def _in_one_task(links: DataFrame) -> DataFrame:
    """The components of a small table, which a single step finds where the table is."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if held:
            table = pa.Table.from_batches(held)
            found = least_reachable(*(table[c].to_numpy() for c in ("a", "b")))
            yield pa.RecordBatch.from_arrays([pa.array(column, table.schema.field("a").type) for column in found], ["node", "root"])

    kind = links.schema["a"].dataType.simpleString()
    return links.coalesce(1).mapInArrow(find, f"node {kind}, root {kind}")


def components(links: DataFrame) -> DataFrame:
    """The least node reachable from each linked node.

    ``links`` has two columns of one orderable type; order, repeats and
    loops do not matter. Returns ``node`` and ``root``, one row per node in a proper
    link, roots included. Each step combines a node's neighbours before the shuffle,
    so a node with very many links does not gather them in one task. Small tables need
    no such steps, each of which costs the caller's process several plans and jobs.
    """
    pair = F.xxhash64("a", "b").cast("decimal(20,0)")
    digest = {"low": F.sum(pair), "mixed": F.sum(pair % 1000003 * (pair % 999983))}
    stars, state = settled(links.toDF("a", "b").where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), **digest)
    seen = None
    while state != seen:
        if state["rows"] <= SMALL_ROWS:
            return _in_one_task(stars)
        seen = state
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                              F.col("m").alias("b"))
        stars, state = settled(small.distinct(), **digest)
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        stars.select("b", "b").distinct())


def joined_stars(stars: DataFrame, links: DataFrame) -> DataFrame:
    """Components after further links, from those found before.

    Only the roots that the new links connect take part in the search, so that settled
    members are not gone through again; each then follows its root. ``stars`` is a
    result of :func:`components` or an empty table of its columns.
    """
    between = links.toDF("a", "b")
    for end in ("a", "b"):
        known = stars.select(F.col("node").alias(end), F.col("root").alias("known"))
        between = between.join(known, end, "left").withColumn(end, F.coalesce("known", end)).drop("known")
    moved = components(between.select("a", "b"))
    followed = stars.join(moved.toDF("root", "now"), "root", "left").select("node", F.coalesce("now", "root").alias("root"))
    return followed.union(moved).distinct()
