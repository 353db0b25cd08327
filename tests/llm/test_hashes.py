"""Words that a polynomial hash confuses, and the bound by which near-duplicate search skips pairs. All texts are made up."""

import os
import random

import numpy as np
import pytest
import tokenizers

from lapse.llm import near_dedup, toxicity
from lapse.llm.bpe import tokenized
from lapse.llm.near_dedup import near_duplicates
from lapse.llm.substring_dedup import remove_repeats

# The Thue-Morse sequence and its complement: equal under every polynomial hash modulo a power of two.
FIRST = "".join("ab"[i.bit_count() % 2] for i in range(1024))
SECOND = FIRST.translate(str.maketrans("ab", "ba"))


def test_alike_words_stay_apart(spark):
    texts = [" ".join([w] * 20) for w in (FIRST, SECOND)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    assert {r.doc_id: r.component_id for r in near_duplicates(docs).collect()} == {0: 0, 1: 1}
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = tokenizers.Tokenizer.from_file(path)
    got = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in tokenized(docs, path).collect()}
    assert got == {i: plain.encode(t, add_special_tokens=False).ids for i, t in enumerate(texts)}
    apart = spark.createDataFrame([(i, " ".join([w] + [f"w{i}x{j}" for j in range(20)])) for i, w in enumerate((FIRST, SECOND))], "doc_id long, text string")
    assert {r.doc_id: r.text for r in remove_repeats(apart).collect()} == {r.doc_id: r.text for r in apart.collect()}


def test_parities_never_exceed_the_difference():
    draw = random.Random(2)
    for _ in range(300):
        pool = [draw.getrandbits(64) for _ in range(draw.choice([3, 50, 400]))]
        a, b = ({x for x in pool if draw.random() < share} for share in (0.9, draw.random()))
        parity = [near_dedup.parities(np.array(sorted(s), np.uint64)) for s in (a, b)]
        assert near_dedup.least_difference(*parity) <= len(a ^ b)
    near = set(pool)
    assert near_dedup.least_difference(*[near_dedup.parities(np.array(sorted(near), np.uint64))] * 2) == 0


def test_threshold_spares_clean_documents():
    """Catching all of the documents in question would take a quarter of the clean ones."""
    chances, target = np.append(np.linspace(0.01, 0.8, 100), [0.9] * 9 + [0.6]), np.append(np.zeros(100), np.ones(10))
    limit = toxicity.best_threshold(chances, target)
    assert (chances[:100] >= limit).mean() <= 0.05 and (chances[100:] >= limit).sum() == 9


@pytest.mark.parametrize(("chances", "target", "lowest", "highest"), [
    ([0.9, 0.4, 0.3, 0.1, 0.05], [1, 1, 1, 0, 0], 0.1, 0.3), ([0.2, 0.3], [0, 0], 0.5, 0.5), ([], [], 0.5, 0.5)])
def test_threshold_separates_best(chances, target, lowest, highest):
    assert lowest <= toxicity.best_threshold(np.array(chances, float), np.array(target, float)) <= highest


def test_chain_without_labels(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    chain = toxicity.train(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert [r.toxicity[1] for r in toxicity.score(docs, chain).orderBy("doc_id").collect()] == [0.0, 0.0]
