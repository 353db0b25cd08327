"""Token alignment against a brute-force version. The texts are made up for the tests."""

import hashlib
import os
from collections import Counter

import pytest

from lapse.llm import alignment

TEXTS = [None, "", " ", "the the the", "Grüße, 世界! 🙂", "a  b\n\tc ▁ é", "<|endoftext|> </s>", "\x00\x7f",
         "It's 2024; naïve cafés re-open.", "zzzzaaaazzzz aaaaa", "It's 2024; naïve cafés re-open.", "reopen " * 300]


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def spans(ids, token_bytes):
    at, out = 0, []
    for i in ids:
        out.append((at, at + len(token_bytes[i]), i))
        at = out[-1][1]
    return out


def expected(rows, pair):
    """Every document's numbers, by comparing all its A tokens with all its B tokens."""
    docs, documents = {}, Counter()
    for doc_id, text in rows:
        a = pair.plain_a.encode(" " + text, add_special_tokens=False).ids if text else []
        b = pair.b.encode(text) if text else []
        if any(b"".join(m[i] for i in ids) != (" " + (text or "")).encode() for ids, m in ((a, pair.bytes_a), (b, pair.bytes_b))):
            a = b = []
        a, b = spans(a, pair.bytes_a), spans(b, pair.bytes_b)
        groups, start = [], 0
        for end in sorted({t[1] for t in a} & {t[1] for t in b}):
            groups.append("|".join(",".join(str(i) for lo, _, i in side if start <= lo < end) for side in (a, b)))
            start = end
        links = [(i, j) for s, e, i in a for u, v, j in b if max(s, u) < min(e, v)]
        documents.update(set(links))
        docs[doc_id] = len(a), len(b), groups, links
    best = {}
    for (i, _), n in documents.items():
        best[i] = max(best.get(i, 0), n)
    return documents, {d: (n_a, n_b, len(groups), len(links), sum(documents[x] == best[x[0]] for x in links), sum(documents[x] for x in links),
                           hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for d, (n_a, n_b, groups, links) in docs.items()}


@pytest.mark.parametrize("hot_pairs", [alignment.HOT_PAIRS, 3])
def test_links_match_brute_force(spark, paths, monkeypatch, hot_pairs):
    """Also where nearly all pairs count as rare and go through the join."""
    monkeypatch.setattr(alignment, "HOT_PAIRS", hot_pairs)
    rows = list(enumerate(TEXTS))
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in rows], "doc_id long, text string, pair string, row int").repartition(3)
    found = alignment.align(docs, *paths)
    documents, by_document = expected(rows, alignment.load_pair(*paths))
    assert {r["doc_id"]: tuple(r)[1:] for r in alignment.link_support(found).collect()} == by_document
    assert {(r["a_id"], r["b_id"]): r["documents"] for r in alignment.linked_pairs(found).collect()} == dict(documents)


def test_long_white_space(spark, paths):
    """A text that the fast tokenizer can't split still gets its tokens."""
    docs = spark.createDataFrame([(1, "a" + " " * 1_200_000 + "b"), (None, "x")], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in alignment.link_support(alignment.align(docs, *paths)).collect()}
    assert rows[1]["n_a"] > 0 and rows[1]["n_b"] > 0 and rows[None]["n_groups"] == 1


def test_empty_table(spark, paths):
    found = alignment.align(spark.createDataFrame([], "doc_id long, text string"), *paths)
    assert alignment.link_support(found).count() == 0 and alignment.linked_pairs(found).count() == 0
