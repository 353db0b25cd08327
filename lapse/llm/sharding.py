"""Resharding by minimum-cost flow: reach new shard sizes while moving the fewest bytes.

Old shards supply bytes, new shards take up to their capacity; bytes that stay cost
nothing, others cost one each. The optimal flow says how much each old shard sends
where. Rows then follow a fixed order of hashes inside their old shard, so each
transfer is one interval of hashes, found by repeated refinement of hash ranges;
no row is compared with others and only the affected shards change.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STEP_BITS, GROUP_BITS, HASH_BITS = 10, 30, 60


def cheapest_flow(arcs: list[list[int]], source: int, sink: int, nodes: int) -> list[int]:
    """Flow on each arc [from, to, capacity, cost] that is largest and then cheapest.

    Successive shortest augmenting paths with node potentials; costs are not negative.
    """
    graph: list[list[int]] = [[] for _ in range(nodes)]
    ends, left, cost = [], [], []
    for a, b, capacity, price in arcs:
        for at, to, room, c in ((a, b, capacity, price), (b, a, 0, -price)):
            graph[at].append(len(ends))
            ends.append(to)
            left.append(room)
            cost.append(c)
    potential = [0] * nodes
    while True:
        distance, via, queue = {source: 0}, {}, [(0, source)]
        while queue:
            d, at = heapq.heappop(queue)
            if d > distance[at]:
                continue
            for e in graph[at]:
                to = ends[e]
                if left[e] and d + (step := cost[e] + potential[at] - potential[to]) < distance.get(to, float("inf")):
                    distance[to] = d + step
                    via[to] = e
                    heapq.heappush(queue, (d + step, to))
        if sink not in distance:
            return [left[2 * i + 1] for i in range(len(arcs))]
        far = max(distance.values())
        potential = [p + distance.get(i, far) for i, p in enumerate(potential)]
        path, at = [], sink
        while at != source:
            path.append(via[at])
            at = ends[via[at] ^ 1]
        amount = min(left[e] for e in path)
        for e in path:
            left[e] -= amount
            left[e ^ 1] += amount


def transfers(sizes: Sequence[int], capacities: Sequence[int]) -> list[tuple[int, int, int]]:
    """The cheapest plan as (old shard, new shard, bytes), in that order; old and new shards of one number are one place.

    All movement passes a hub, so the network grows with the number of shards, not of pairs.
    """
    if sum(capacities) < sum(sizes):
        raise ValueError("the capacities are less than the data")
    old, new = len(sizes), len(capacities)
    source, sink, hub = old + new, old + new + 1, old + new + 2
    arcs = [[source, i, size, 0] for i, size in enumerate(sizes)] + [[old + j, sink, c, 0] for j, c in enumerate(capacities)]
    stay = len(arcs)
    arcs += [[i, old + i, sizes[i], 0] for i in range(min(old, new))]
    leave = len(arcs)
    arcs += [[i, hub, size, 1] for i, size in enumerate(sizes)]
    enter = len(arcs)
    arcs += [[hub, old + j, c, 0] for j, c in enumerate(capacities)]
    flow = cheapest_flow(arcs, source, sink, old + new + 3)
    plan = [(i, i, flow[stay + i]) for i in range(min(old, new)) if flow[stay + i]]
    wants = [[j, flow[enter + j]] for j in range(new) if flow[enter + j]]
    for i in range(old):
        rest = flow[leave + i]
        while rest:
            amount = min(rest, wants[-1][1])
            plan.append((i, wants[-1][0], amount))
            rest -= amount
            wants[-1][1] -= amount
            if not wants[-1][1]:
                wants.pop()
    return sorted(plan)


def even_capacities(total: int, shards: int) -> list[int]:
    """Capacities that differ by one byte at most and add up to the total."""
    return [total // shards + (j < total % shards) for j in range(shards)]


def reshard(rows: DataFrame, order: Column, shards: int | Sequence[int], old: str = "old_shard", size: str = "size") -> DataFrame:
    """Add ``shard`` to rows that have an old shard number and a size in bytes.

    ``shards`` is the number of new shards, of nearly equal sizes then, or their
    capacities. ``order`` is a hash of 60 bits; inside an old shard rows move in its order.
    Rows that share its upper 30 bits stay together if they are less than a thousandth of
    a new shard; otherwise a cut may pass between two values of ``order``. An empty table
    gets an empty result; null sizes count as 0.
    """
    rows = rows.withColumn(size, F.coalesce(size, F.lit(0)))
    ranked = rows.withColumn("__order", order)
    sums = {r[0]: r[1] for r in ranked.groupBy(old).agg(F.sum(size)).collect()}
    sizes = [sums.get(i, 0) for i in range(max(sums, default=-1) + 1)]
    plan = transfers(sizes, even_capacities(sum(sizes), shards) if isinstance(shards, int) else shards)
    cuts = _cut_points(ranked, old, size, plan, sum(sizes) / 1000 / max(1, len({j for _, j, _ in plan})))
    shard = F.lit(None).cast("int")
    for i, group in groupby(reversed(plan), key=lambda t: t[0]):
        group = sorted(group)
        inner = F.lit(group[-1][1])
        for (_, j, _), cut in zip(group[-2::-1], reversed(cuts.get(i, [])), strict=True):
            inner = F.when(F.col("__order") < cut, j).otherwise(inner)
        shard = F.when(F.col(old) == i, inner).otherwise(shard)
    return ranked.withColumn("shard", F.coalesce(shard, F.lit(0))).drop("__order")


def _cut_points(ranked: DataFrame, old: str, size: str, plan: list[tuple[int, int, int]], slack: float) -> dict[int, list[int]]:
    """For each old shard the hashes at which one transfer ends and the next begins.

    Each pass sums the sizes of 1,024 ranges around every cut, so what reaches the
    driver depends on the number of cuts alone.
    """
    cuts: dict[int, list[int]] = {}
    seeks = []  # [old shard, bytes before the cut inside the range, low end of the range, whether its upper end is nearer]
    for i, group in groupby(plan, key=lambda t: t[0]):
        before = 0
        for _, _, amount in list(group)[:-1]:
            before += amount
            seeks.append([i, before, 0, False])
    for bits in range(HASH_BITS - STEP_BITS, -1, -STEP_BITS):
        if not seeks:
            break
        ranges = ranked.sparkSession.createDataFrame(sorted({(s[0], s[2] >> (bits + STEP_BITS)) for s in seeks}), f"{old} int, __range long")
        within = ranked.withColumn("__range", F.shiftright("__order", bits + STEP_BITS)).join(F.broadcast(ranges), [old, "__range"])
        sums: dict[tuple[int, int], list[tuple[int, int]]] = {}
        for r in within.groupBy(old, F.shiftright("__order", bits).alias("part")).agg(F.sum(size).alias("n")).collect():
            sums.setdefault((r[0], r[1] >> STEP_BITS), []).append((r[1], r[2]))
        for s in seeks:
            parts = sorted(sums.get((s[0], s[2] >> (bits + STEP_BITS)), []))
            for part, n in parts:
                s[2] = part << bits
                if n >= s[1]:
                    break
                s[1] -= n
            s[3] = bool(parts) and s[1] > n - s[1]
            if bits == GROUP_BITS and parts and n < slack:
                cuts.setdefault(s[0], []).append(s[2] + (s[3] << bits))
                s[1] = None
        seeks = [s for s in seeks if s[1] is not None]
    for i, _, low, after in seeks:
        cuts.setdefault(i, []).append(low + after)
    return {i: sorted(c) for i, c in cuts.items()}


def number_slots(rows: DataFrame, shard: str, order: Column, parts: int = 1024) -> DataFrame:
    """Add ``slot``: a gapless number from 0 within each shard, in no task that holds a whole shard.

    ``order`` is a column that spreads rows evenly; each shard is numbered in ``parts`` pieces.
    """
    rows = rows.withColumn("__part", F.pmod(F.xxhash64(order), F.lit(parts)).cast("int"))
    counts = rows.groupBy(shard, "__part").agg(F.count("*").alias("n"))
    before = Window.partitionBy(shard).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(shard, "__part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__before"))
    within = Window.partitionBy(shard, "__part").orderBy(order)
    return (rows.withColumn("__n", F.row_number().over(within)).join(F.broadcast(offsets), [shard, "__part"])
            .withColumn("slot", (F.col("__before") + F.col("__n") - 1).cast("long")).drop("__part", "__n", "__before"))


def rewrite_shards(rows: DataFrame, path: str, shard: str = "shard", old: str = "old_shard") -> DataFrame:
    """Write the shards that gain or lose rows to the new folder ``path``, and return all rows in the new layout.

    Rows of other shards are read from where they were. Large shards become several files.
    """
    touched = [r[0] for r in rows.where(F.col(shard) != F.col(old)).select(F.explode(F.array(shard, old)).alias("s")).distinct().collect()]
    if not touched:
        return rows
    rows.where(F.col(shard).isin(touched)).hint("rebalance", shard).write.partitionBy(shard).parquet(path)
    return rows.sparkSession.read.parquet(path).select(rows.columns).union(rows.where(~F.col(shard).isin(touched)))
