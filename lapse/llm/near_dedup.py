"""Near-duplicate documents: one-permutation MinHash, banded buckets, star-shaped candidates.

A document's set holds the hashes of its distinct runs of ``shingle`` lower-cased
words. One permutation hashes the set into bins; an empty bin borrows from the
first filled one in its own fixed random order (optimal densification). Documents
that agree on a whole band of bins share a bucket. A bucket offers pairs of its
centre with each other member, never all pairs; a pair counts only if the full sets
are similar enough.

Where a bucket's members then lie in different components, as with many documents
around one long passage, they are dealt anew by their rarest shingles: similar sets
share one of these, and its place in each set bounds the size of a partner. Stars
around the smallest sets settle these buckets in a few rounds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapse.llm.components import SMALL_ROWS, fewer, joined_stars, settled
from lapse.llm.words import LOWER_VALUES, spans, text_blocks, window_hashes, word_hashes
from lapse.session import cut_lineage

BINS, ROWS = 128, 4
"""128 bins in 32 bands of 4: a pair of similarity 0.75 misses every bucket once in 200,000 times."""
CENTRES = 64
"""Stars formed at once in an unsettled bucket; members of one component share a slot, so that small ones get their turn."""
SKETCH_WORDS = 4
"""Length of the parities that travel with a bucket's members, in words of 64 bits."""
RARITY_SLOTS = 1 << 20
"""Size of the table that tells rare shingles from common ones."""
_SLOT_SHIFT = 20
_BIN_BITS = np.uint64(57)
_LOWEST = np.arange(BINS, dtype=np.uint64) << _BIN_BITS
_random = np.random.default_rng(75)
_BORROW = np.stack([_random.permutation(BINS) for _ in range(BINS)], axis=1)
_MIXERS = _random.integers(1, 2**63, (BINS // ROWS, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(column: pa.Array, shingle: int) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct shingles; a shorter text is one shingle."""
    for lo, hi, data, bounds in text_blocks(column):
        starts, ends, first = spans(data, bounds)
        words = word_hashes(data, starts, ends, LOWER_VALUES)
        runs = window_hashes(words, shingle)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            if b - a >= shingle:
                yield np.unique(runs[a:b - shingle + 1])
            else:
                yield window_hashes(words[a:b], b - a) if b > a else runs[:0]


def signature(members: np.ndarray) -> np.ndarray:
    """The least hash of each bin of a non-empty sorted set; empty bins borrow."""
    cuts = np.append(np.searchsorted(members, _LOWEST), len(members))
    full = cuts[1:] > cuts[:-1]
    values = members[np.minimum(cuts[:-1], len(members) - 1)]
    empty = np.flatnonzero(~full)
    if len(empty):
        order = _BORROW[:, empty]
        values[empty] = values[order[full[order].argmax(0), np.arange(len(empty))]]
    return values


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One bucket key for each band of each signature."""
    banded = signatures.reshape(len(signatures), BINS // ROWS, ROWS)
    keys = (banded * _MIXERS).sum(2, dtype=np.uint64)
    return (keys ^ (keys >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle: int = 5, percent: int = 75) -> DataFrame:
    """Find the near-duplicate group of every document.

    Documents are linked if their sets share at least ``percent`` of their union.
    Returns the id, ``n_shingles``, ``component_id`` (least id reachable over links)
    and ``kept`` (the document has that id), one row per input row. A text that is
    null, empty or without words has an empty set and no links. A row without id
    has no links either: its ``component_id`` is null and it is kept. Rows that
    repeat an id are compared by their own texts. Other columns are ignored.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, found = [], [], []
            for members in shingle_sets(batch.column("text"), shingle):
                sizes.append(len(members))
                keys.append(hashlib.blake2b(members.tobytes(), digest_size=16).digest() if len(members) else None)
                if len(members):
                    found.append(signature(members))
            bands = iter(band_keys(np.stack(found)).view(np.int64) if found else ())
            bands = [next(bands) if k else None for k in keys]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["id", "n_shingles", "set_key", "bands"])

    signed = cut_lineage(docs.mapInArrow(sign, f"id {id_type}, n_shingles long, set_key binary, bands array<long>"))
    classes = cut_lineage(
        signed.where("id is not null and set_key is not null").groupBy("set_key")
        .agg(F.min("id").alias("class_id"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands"))
        .withColumn("node", F.monotonically_increasing_id()))
    entries = classes.select(F.explode("bands").alias("bucket"), "node", "size", F.floor(F.col("size") * 100 / percent).alias("reach"))
    stars = docs.sparkSession.createDataFrame([], "node long, root long")
    unsettled, _ = _unsettled(entries, stars)
    wanted = unsettled.select("node").distinct().join(classes.select("node", "class_id", "set_key"), "node")
    sets = _full_sets(docs, wanted, shingle)
    unsettled, rows, stars = _compare_with_centres(unsettled.join(sets.select("node", "sketch"), "node"), stars, sets, percent, "node", F.lit(0))
    sets = cut_lineage(_only(sets, unsettled.select("node"), rows))
    unsettled, rows = _unsettled(_rare_shingles(sets, percent), stars)
    unsettled = cut_lineage(fewer(unsettled.join(sets.select("node", "sketch"), "node"), rows))
    turn = 0
    while rows:
        turn += 1
        slot = F.pmod(F.xxhash64("root", F.lit(turn)), F.lit(CENTRES))
        unsettled, rows, stars = _compare_with_centres(unsettled, stars, sets, percent, "size", slot)

    grouped = classes.select("set_key", "class_id", "node").join(stars, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = grouped.groupBy("root").agg(F.min("class_id").alias("component_id"))
    grouped = grouped.join(least, "root").select("set_key", "component_id")
    found = signed.select("id", "n_shingles", "set_key").join(grouped, "set_key", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return found.select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"),
                        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def _unsettled(entries: DataFrame, stars: DataFrame) -> tuple[DataFrame, int]:
    """The entries, with their roots, of buckets that hold several components within reach of each other; and their number."""
    rooted = entries.join(stars, "node", "left").withColumn("root", F.coalesce("root", "node"))
    spread = [F.min("size").alias("least"), F.min("root").alias("lo"), F.max("root").alias("hi")]
    several = rooted.groupBy("bucket").agg(*spread).where("lo < hi").select("bucket", "least")
    near, seen = settled(rooted.join(several, "bucket").where("reach >= least").select(rooted.columns))
    several = near.groupBy("bucket").agg(*spread).where("lo < hi").select("bucket")
    left, seen = settled(fewer(near.join(several, "bucket"), seen["rows"]))
    return left, seen["rows"]


def _compare_with_centres(unsettled: DataFrame, stars: DataFrame, sets: DataFrame, percent: int,
                          order: str, slot: Column) -> tuple[DataFrame, int, DataFrame]:
    """Link each bucket's first member by ``order`` in every slot to all its others.

    The sketches, parities of 256 parts, rule out most dissimilar pairs of short and middling
    texts inside the bucket, before a pair is made.
    Returns what stays unsettled, its number of rows, and the components.
    """
    centre = F.min_by(F.struct("node", "root", "size", "reach", "sketch"), F.struct(order, "node")).alias("centre")
    chosen, _ = settled(unsettled.withColumn("slot", slot).groupBy("bucket", "slot").agg(centre).select("bucket", "centre"))
    apart = sum((F.bit_count(F.col("sketch")[i].bitwiseXOR(F.col("centre.sketch")[i])) for i in range(SKETCH_WORDS)), F.lit(0))
    pairs = (unsettled.join(chosen, "bucket").where("centre.root <> root and reach >= centre.size and centre.reach >= size")
             .where((100 + percent) * apart <= (100 - percent) * (F.col("size") + F.col("centre.size")))
             .select(F.least("node", "centre.node").alias("a"), F.greatest("node", "centre.node").alias("b")).distinct())
    links, seen = settled(_similar(pairs, sets, percent))
    if seen["rows"]:
        stars, _ = settled(joined_stars(stars, links))
    rest = unsettled.drop("root").join(chosen.select("bucket", F.col("centre.node").alias("node")), ["bucket", "node"], "left_anti")
    return *_unsettled(rest, stars), stars


def _only(sets: DataFrame, nodes: DataFrame, rows: int) -> DataFrame:
    """The sets of some nodes; few nodes, by their number of ``rows``, are sent to the sets, which then stay where they are."""
    nodes = nodes.distinct()
    return sets.join(F.broadcast(nodes) if rows <= 2 * SMALL_ROWS else nodes, "node", "left_semi")


def _rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """Buckets by shingle: each set's rarest ones, as many as a similar set could lack, and one more.

    Rarity is a count in a table of fixed size; shingles that share a slot only
    lose some of their order. If the first shingle that two similar sets share has
    ``k`` others before it in one set, both sizes are bounded by what follows it: ``reach``
    is the largest size that a partner can have.
    """
    slots = lambda members: (members >> np.uint64(_SLOT_SHIFT)).astype(np.int64) % RARITY_SLOTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(RARITY_SLOTS, np.int64)
        for batch in batches:
            total += np.bincount(slots(batch.column("members").flatten().to_numpy().view(np.uint64)), minlength=RARITY_SLOTS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["slot", "n"])

    counted = sets.select("members").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    rarity = np.zeros(RARITY_SLOTS, np.int64)
    rarity[counted["slot"].to_numpy()] = counted["n"].to_numpy()

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, members in zip(batch.column("node").to_pylist(), batch.column("members"), strict=True):
                members = members.values.to_numpy().view(np.uint64)
                size, n = len(members), rarity[slots(members)]
                first = np.lexsort((members, n))[:size - -(-percent * size // 100) + 1]
                reach = (size - np.arange(len(first))) * (100 + percent) // percent - size
                shared = n[first] > 1
                rows = int(shared.sum())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(members[first][shared].view(np.int64)), pa.array(np.full(rows, node)), pa.array(np.full(rows, size)), pa.array(reach[shared])],
                    ["bucket", "node", "size", "reach"])

    return sets.select("node", "members").mapInArrow(deal, "bucket long, node long, size long, reach long")


def _full_sets(docs: DataFrame, wanted: DataFrame, shingle: int) -> DataFrame:
    """The full sets of the wanted classes: node, size, members, parity, sketch."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, sizes, found, parity, sketch = [], [], [], [], []
            for node, key, members in zip(batch.column("node").to_pylist(), batch.column("set_key").to_pylist(),
                                          shingle_sets(batch.column("text"), shingle), strict=True):
                if hashlib.blake2b(members.tobytes(), digest_size=16).digest() == key:
                    nodes.append(node)
                    sizes.append(len(members))
                    found.append(members.view(np.int64))
                    parity.append(parities(members))
                    sketch.append(np.frombuffer(odd_parts(members, 64 * SKETCH_WORDS), np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()), pa.array(found, pa.list_(pa.int64())), pa.array(parity, pa.binary()),
                 pa.array(sketch, pa.list_(pa.int64()))],
                ["node", "size", "members", "parity", "sketch"])

    texts = docs.join(wanted.withColumnRenamed("class_id", "id"), "id").select("node", "set_key", "text")
    return cut_lineage(texts.mapInArrow(read, "node long, size long, members array<long>, parity binary, sketch array<long>"))


def parities(members: np.ndarray) -> bytes:
    """A bit for each part of the hash space, set if the set has an odd number of members there.

    Two sets differ in at least as many members as their parities differ in bits.
    """
    return odd_parts(members, 1 << max(6, int(2 * len(members)).bit_length()))


def odd_parts(members: np.ndarray, parts: int) -> bytes:
    """The parities at a given number of parts, a power of two."""
    counts = np.bincount((members & np.uint64(parts - 1)).astype(np.int64), minlength=parts)
    return np.packbits(counts.astype(np.uint8) & 1, bitorder="little").tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """The number of bits in which two parities differ, at the resolution of the shorter one."""
    if len(a) > len(b):
        a, b = b, a
    x, y, parts = int.from_bytes(a, "little"), int.from_bytes(b, "little"), 8 * len(b)
    while parts > 8 * len(a):
        parts //= 2
        y = (y >> parts) ^ (y & (1 << parts) - 1)
    return (x ^ y).bit_count()


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs of nodes whose full sets are similar enough.

    The parities, a small part of the sets' size, refute nearly all other pairs, so that
    full sets are only sent for pairs that are similar or nearly so.
    """
    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.column("size_a").to_numpy() + batch.column("size_b").to_numpy()
            apart = np.fromiter(map(least_difference, batch.column("parity_a").to_pylist(), batch.column("parity_b").to_pylist()), np.int64, len(size))
            yield batch.select(["a", "b"]).filter(pa.array((100 + percent) * apart <= (100 - percent) * size))

    def side(sets: DataFrame, name: str, column: str) -> DataFrame:
        return sets.select(F.col("node").alias(name), F.col("size").alias(f"size_{name}"), F.col(column).alias(f"{column}_{name}"))

    near, seen = settled(pairs.join(side(sets, "b", "parity"), "b").join(side(sets, "a", "parity"), "a").mapInArrow(possible, "a long, b long"))
    compared = _only(sets, near.select(F.explode(F.array("a", "b")).alias("node")), 2 * seen["rows"])
    both = F.size(F.array_intersect("members_a", "members_b"))
    return (near.join(side(compared, "b", "members"), "b").join(side(compared, "a", "members"), "a")
            .where((100 + percent) * both >= percent * (F.col("size_a") + F.col("size_b"))).select("a", "b"))
