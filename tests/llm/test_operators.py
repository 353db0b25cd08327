"""Packing, resharding, search, tokens, URL rules and the classifiers. All rows are made up for the tests."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lapse.llm import bpe, language, packing, sharding, toxicity, url_rules, vector_search


def test_packing_places_every_character_once(spark):
    lengths = [0, 1, 5, 99, 100, 101, 250, 64, 64, 32, 33, 7]
    docs = spark.createDataFrame([(i, "é" * n, "clash") for i, n in enumerate(lengths)] + [(99, None, "clash")], "doc_id long, text string, piece string")
    rows = packing.pack_documents(docs, capacities=(32, 64, 100)).toPandas()
    assert rows.groupby("doc_id")["length"].sum().to_dict() == dict(enumerate(lengths)) | {99: 0}
    for _, sequence in rows.groupby("sequence_id"):
        sequence = sequence.sort_values(["offset", "length"])
        assert (sequence["offset"].to_numpy() == np.append(0, sequence["length"].cumsum()[:-1])).all()
        assert sequence["capacity"].iloc[0] == next(c for c in (32, 64, 100) if c >= sequence["length"].sum())
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_cheapest_transfers_move_only_the_surplus():
    draw = random.Random(2)
    for _ in range(50):
        sizes = [draw.randrange(100) for _ in range(draw.randrange(1, 7))]
        wanted = sharding.even_capacities(sum(sizes), draw.randrange(1, 7))
        plan = sharding.transfers(sizes, wanted)
        assert [sum(n for i, _, n in plan if i == k) for k in range(len(sizes))] == sizes
        assert [sum(n for _, j, n in plan if j == k) for k in range(len(wanted))] == wanted
        assert sum(n for i, j, n in plan if i != j) == sum(sizes) - sum(map(min, sizes, wanted))
    with pytest.raises(ValueError):
        sharding.transfers([5], [4])


def test_reshard(spark, tmp_path):
    draw = random.Random(3)
    rows = spark.createDataFrame([(i, draw.randrange(3) if i % 3 else 0, draw.randrange(1, 50)) for i in range(3000)], "k long, old_shard int, size long")
    order = F.xxhash64("k").bitwiseAND(F.lit((1 << sharding.HASH_BITS) - 1))
    placed = sharding.reshard(rows, order, 4)
    found = sharding.number_slots(sharding.rewrite_shards(placed, str(tmp_path / "new")), "shard", "k").toPandas()
    total = found.groupby("shard")["size"].sum()
    assert len(found) == 3000 and found["k"].is_unique and total.max() - total.min() <= 200
    assert all(sorted(g) == list(range(len(g))) for _, g in found.groupby("shard")["slot"])
    assert sharding.reshard(rows.limit(0), order, 4).count() == 0


def test_top_k_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CANDIDATE_BLOCK", 100)
    draw = np.random.default_rng(1)
    vectors = np.round(draw.standard_normal((400, 8)), 1)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(500, None), (501, [1.0, None] * 4), (502, [float("nan")] * 8), (503, []), (510, [1.0])]
    found = vector_search.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 10 == 0, k=5)
    whole = np.floor(1024 * vectors.astype(np.float32).astype(float)).astype(int)
    expected = set()
    for q in range(0, 400, 10):
        score = whole @ whole[q]
        expected |= {(q, k + 1, i, score[i]) for k, i in enumerate([i for i in np.lexsort((np.arange(400), -score)) if i != q][:5])}
    assert {tuple(r) for r in found.collect()} == expected


def test_tokens_match_the_library(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = [None, "", " \t", "It's 12 O'CLOCK!!! aaaaaaa ÉTÉ e\u0301te\u0301 ΣΟΦΟΣ", "a\x1cb\xa0c\u2028d", "<|endoftext|>x<|startoftext|> <|end", "日本語 😀", "ab" * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in bpe.tokenized(docs, path).collect():
        ids = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_url_rules(spark, monkeypatch):
    rules = [("org", "/", "allow"), ("example.org", "/a/", "block"), ("b.example.org", "/a", "allow"), ("com", "/x", "block"), ("Org", "/", "block"), (None, "/", "block")]
    urls = [None, "", "no scheme.org/", "http://EXAMPLE.org/a/1?q#f", "http://b.example.org/a/1", "http://c.example.org/b", "http://org", "http://notorg/",
            "http://x.com/xy", "http://com.org.com/y", "a://b.org/c://d.com/x", "http://example.org?/a/"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    expected = [None, None, None, "example.org/a/", "b.example.org/a", "org/", None, None, "com/x", None, "org/", None]
    for limit in (500_000, 2):
        monkeypatch.setattr(url_rules, "RULES_PER_PASS", limit)
        found = url_rules.apply_rules(pages, spark.createDataFrame(rules, "host string, path string, verdict string"), default="none").orderBy("page_id").collect()
        assert [r["rule"] for r in found] == expected
        assert [r["verdict"] for r in found][3:6] == ["block", "allow", "allow"]
        assert (found[3]["host"], found[3]["path"]) == ("example.org", "/a/1")


def test_network_gradients():
    """Backpropagation agrees with small changes of each kind of weight."""
    draw = np.random.default_rng(0)
    net = language.new_network(["a", "b", "c"], 3)
    for name in ("read", "recur", "offset", "out", "bias"):
        setattr(net, name, getattr(net, name).astype(float))
    text, target = draw.integers(97, 100, (7, 6)).astype(np.uint8), draw.integers(3, size=6)
    _, grads = language._gradients(net, text, target)
    for weights, grad in zip(net.parameters(), grads):
        at = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        before = weights[at]
        losses = []
        for step in (0.01, -0.01):
            weights[at] = before + step
            losses.append(language._gradients(net, text, target)[0])
        weights[at] = before
        assert (losses[0] - losses[1]) / 0.02 == pytest.approx(grad[at], rel=0.05)


def test_languages_of_held_out_texts(spark):
    draw = random.Random(6)
    parts = {"xx": ["ka", "ro", "mi", "tu"], "yy": ["sch", "ung", "er", "ich"]}
    make = lambda lang, n: " ".join("".join(draw.choices(parts[lang], k=3)) for _ in range(n))
    seen = [(make(lang, 40), lang) for lang in ["xx", "yy"] * 60]
    net = language.train([t.encode() for t, _ in seen], [lang for _, lang in seen], steps=60, batch=64)
    docs = [(i, make(lang, 5 + 40 * i), lang) for i, lang in enumerate(["xx", "yy"] * 10)] + [(50, None, "und"), (51, "", "und"), (52, "12 !", "und")]
    rows = language.identify(spark.createDataFrame(docs, "doc_id long, text string, lang string"), net).collect()
    assert {r["doc_id"]: r["lang_pred"] for r in rows} == {i: lang for i, _, lang in docs}
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_toxic_words_are_found_in_unseen_texts(spark):
    draw = random.Random(8)
    plain = [f"word{i}" for i in range(60)]

    def make(toxic, bad):
        words = draw.choices(plain, k=40) + ["vile", "nasty"] * (2 * toxic) + ["spam"] * (4 * bad)
        draw.shuffle(words)
        return ", ".join(words)

    labels = [(i, int(i % 4 != 1), int(i % 3 == 0)) for i in range(400)]
    docs = spark.createDataFrame([(i, make(t, 1 - q), 0.5) for i, q, t in labels], "doc_id long, text string, toxicity double")
    chain = toxicity.train(docs, spark.createDataFrame(labels[:300] + [(1000, 1, 1), (5, None, 1)], "doc_id long, quality int, toxic int"))
    rows = toxicity.score(docs, chain).collect()
    assert sum(r["toxic"] == (r["doc_id"] % 3 == 0) for r in rows if r["doc_id"] >= 300) >= 98
    odd = toxicity.score(spark.createDataFrame([(1, None), (2, ""), (3, "1 2")], "doc_id long, text string"), chain).collect()
    assert not any(r["toxic"] or r["toxicity"]["toxic"] for r in odd)
