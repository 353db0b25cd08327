"""Duplicates and repeated passages against brute force. The texts are made up for the tests."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lapse.llm.components import components, joined_stars
from lapse.llm.exact_dedup import exact_duplicates
from lapse.llm.near_dedup import near_duplicates
from lapse.llm.substring_dedup import _possibly_in, kept_words, mark_repeats, pack, remove_repeats
from lapse.session import cut_lineage

SCHEMA = "doc_id long, text string, id string"


@pytest.fixture(scope="module")
def texts():
    """Rows with near and exact copies, shared passages, nulls, empty and one-word texts."""
    draw = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    base = [[draw.choice(words) for _ in range(draw.choice([3, 6, 20, 60, 200]))] for _ in range(30)]
    shared = [draw.choice(words) for _ in range(40)]
    rows = [(0, None), (1, ""), (2, " \n"), (3, "one"), (4, "one"), (5, "One"), (6, "x" * 70000)]
    for i in range(150):
        text = list(draw.choice(base))
        for _ in range(draw.choice([0, 0, 1, 3, 8])):
            text[draw.randrange(len(text))] = draw.choice(words)
        if i % 9 == 0:
            text[len(text) // 2:len(text) // 2] = shared[draw.randrange(10):]
        rows.append((10 + i, draw.choice([" ", "\n", "  "]).join(text)))
    return rows


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "clash") for i, t in rows], SCHEMA).repartition(3)


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_near_duplicates_match_all_pairs(spark, texts):
    sets = {i: shingles(t) for i, t in texts}
    root = {i: i for i in sets}

    def find(i):
        return i if root[i] == i else find(root[i])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates(frame(spark, texts)).collect()}
    assert got == {i: (len(s), find(i), find(i) == i) for i, s in sets.items()}


def test_near_duplicates_without_rows_or_ids(spark):
    assert near_duplicates(frame(spark, [])).count() == 0
    rows = near_duplicates(frame(spark, [(None, "a b c"), (7, "a b c"), (7, "a b c"), (8, "a b c")])).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in rows) == [(0, 0, True), (7, 7, True), (7, 7, True), (8, 7, False)]


@pytest.mark.parametrize("weak", [False, True])
def test_exact_duplicates(spark, texts, weak):
    """A hash with few values collides often; the comparison of texts must keep the groups apart."""
    extra = {"content_hash": lambda t: F.substring(F.md5(t), 1, 1)} if weak else {}
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact_duplicates(frame(spark, texts), keep="largest", **extra).collect()}
    groups = {}
    for i, t in texts:
        groups.setdefault(t or "", []).append(i)
    assert got == {i: (max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""])) for i, t in texts}


@pytest.mark.parametrize("limit", [2_000_000, 50])
def test_repeated_passages(spark, texts, limit, monkeypatch):
    """Small buckets are sorted in memory and crowded ones aggregated; both find the same windows."""
    monkeypatch.setattr("lapse.llm.substring_dedup.BUCKET_WINDOWS", limit)
    first = {}
    for i, t in texts:
        words = (t or "").split()
        for k in range(len(words) - 12):
            first.setdefault(tuple(words[k:k + 13]), i)
    marked = mark_repeats(frame(spark, texts)).collect()
    assert len(marked) == len(texts) and marked[0]["id"] == "clash"
    for row in marked:
        words = (row["text"] or "").split()
        keep = [True] * len(words)
        for k in range(len(words) - 12):
            if first[tuple(words[k:k + 13])] < row["doc_id"]:
                keep[k:k + 13] = [False] * 13
        kept, n = kept_words(row["text"], row["repeated_runs"])
        assert n == len(words) and [w.decode() for w in kept] == [w for w, k in zip(words, keep) if k]


def test_remove_repeats_keeps_other_texts(spark):
    passage = " ".join(f"p{i}" for i in range(20))
    rows = {r["doc_id"]: r["text"] for r in remove_repeats(frame(spark, [(1, passage), (2, f"a\n{passage} b"), (3, "c  d"), (4, None)])).collect()}
    assert rows == {1: passage, 2: "a b", 3: "c  d", 4: None}


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(30, 31), (31, 30), (40, 40)], "x long, y long")
    assert {tuple(r) for r in components(links).collect()} == {(i, 0) for i in range(21)} | {(30, 30), (31, 30)}


def test_components_of_small_tables_take_few_jobs(spark, monkeypatch):
    """A long chain needs no more jobs than a short one, and the steps for large tables give the same result."""
    links = cut_lineage(spark.createDataFrame([(i, i + 1) for i in range(60)] + [(90, 70), (80, 90)], "x long, y long"))
    spark.sparkContext.setJobGroup("components", "")
    found = sorted(map(tuple, components(links).collect()))
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("components"))
    spark.sparkContext.setJobGroup("", "")
    assert jobs <= 5
    monkeypatch.setattr("lapse.llm.components.SMALL_ROWS", -1)
    assert found == sorted(map(tuple, components(links).collect())) == [(i, 0) for i in range(61)] + [(70, 70), (80, 70), (90, 70)]


def test_components_grow_with_later_links(spark):
    """Links that arrive in batches give the same components as all links at once."""
    rng = random.Random(5)
    links = [(rng.randrange(120), rng.randrange(120)) for _ in range(90)]
    stars = spark.createDataFrame([], "node long, root long")
    for k in range(0, 90, 30):
        stars = cut_lineage(joined_stars(stars, spark.createDataFrame(links[k:k + 30], "a long, b long")))
    whole = components(spark.createDataFrame(links, "a long, b long"))
    assert sorted(map(tuple, stars.collect())) == sorted(map(tuple, whole.collect()))


def test_texts_without_repeats_are_told_apart_before_the_join(spark):
    """No document with repeats is missed, and hardly another one is taken for one."""
    docs = spark.range(-3000, 3000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"))
    docs = docs.union(spark.createDataFrame([(None, "text")], "doc_id long, text string"))
    ids = spark.range(-3000, 3000, 7).withColumnRenamed("id", "__id")
    found = [r.doc_id for r in _possibly_in(docs, ids, "doc_id").where("__possible").collect()]
    assert set(range(-3000, 3000, 7)) <= set(found) and len(found) <= 860
    assert _possibly_in(docs, ids.limit(0), "doc_id").where("not __possible").count() == 6001


def test_packing_texts_does_not_hold_all_their_overlapping_stretches():
    words = np.random.default_rng(5).integers(0, 10**6, 400_000).astype(str)
    texts = [" ".join(part) for part in np.split(words, 2000)]
    ids = pa.array(range(len(texts)))
    batch = pa.RecordBatch.from_arrays([ids, ids, pa.array(texts)], ["id", "text_key", "text"])
    tracemalloc.start()
    packed = pack(batch, 13, 400)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(packed["size"].to_pylist()) > 2 * batch.nbytes
    assert peak < 4 * batch.nbytes
