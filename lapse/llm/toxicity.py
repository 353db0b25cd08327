"""Toxicity categories by a classifier chain.

Each category has a linear model over hashed words. The models run in a fixed order,
and each sees the probabilities that the earlier ones gave. In training these come
from models that did not see the document (out-of-fold), as they will in use.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapse.llm.words import LOWER_VALUES, NO_LETTER, spans, text_blocks, word_hashes

FEATURES = 1 << 18
LABELLED_DOCUMENTS = 8000
"""Most labelled documents that training sees; they are chosen by a hash of the id."""
LEAST_DOCUMENTS = 15
"""A feature counts if it is in so many of these, or in one of fifty if they are few."""
CLEAN_LOSS = 0.05
"""Largest share of clean documents that a filter may take for toxic ones."""
PREFIX = 4
CATEGORIES = {"low_quality": "quality = 0", "toxic": "toxic = 1"}
"""The chain, in order, as conditions on the label table."""


@dataclass
class Link:
    """One model of the chain: weights of words and of the earlier probabilities."""

    words: np.ndarray
    earlier: np.ndarray
    bias: float


@dataclass
class Chain:
    categories: list[str]
    links: list[Link]
    used: np.ndarray
    threshold: float = 0.5


def document_features(column: pa.Array, used: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For blocks of texts: number of texts, and text, feature and value of each entry.

    Features are lower-cased words and their first bytes, with a value that grows with
    their share of the text's words. ``used`` marks the features of interest.
    """
    for lo, hi, data, bounds in text_blocks(column, 1 << 19):
        starts, ends, first = spans(data, bounds, NO_LETTER)
        size = np.diff(first)
        text = np.repeat(np.arange(hi - lo), size)
        whole = word_hashes(data, starts, ends, LOWER_VALUES)
        prefix = word_hashes(data, starts, np.minimum(ends, starts + PREFIX), LOWER_VALUES) ^ np.uint64(PREFIX)
        feature = (np.concatenate([whole, prefix]) % np.uint64(FEATURES)).astype(np.int64)
        text = np.concatenate([text, text])
        if used is not None:
            text, feature = text[used[feature]], feature[used[feature]]
        entry, count = np.unique(text * FEATURES + feature, return_counts=True)
        text, feature = entry // FEATURES, entry % FEATURES
        yield hi - lo, text, feature, np.log1p(100 * count / size[text])


def _probability(scores: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(scores, -30, 30)))


def _fit(rows: np.ndarray, features: np.ndarray, values: np.ndarray, earlier: np.ndarray, target: np.ndarray, steps: int = 80) -> Link:
    """Logistic regression with a small quadratic penalty, by Adam over all rows."""
    n, width = len(target), int(features.max(initial=-1)) + 1
    weights, first, second = np.zeros(width + earlier.shape[1]), 0.0, 0.0
    bias = float(np.log((target.sum() + 0.5) / (n - target.sum() + 0.5)))
    for step in range(1, steps + 1 if 0 < target.sum() < n else 1):
        error = _probability(np.bincount(rows, values * weights[features], n) + earlier @ weights[width:] + bias) - target
        slope = np.concatenate([np.bincount(features, values * error[rows], width), error @ earlier]) / n + 1e-5 * weights
        first = slope if step == 1 else 0.9 * first + 0.1 * slope
        second = slope * slope if step == 1 else 0.99 * second + 0.01 * slope * slope
        weights -= 0.2 * first / (np.sqrt(second) + 1e-5)
        bias -= 0.5 * error.mean()
    return Link(weights[:width], weights[width:], bias)


def _score(link: Link, n: int, rows: np.ndarray, features: np.ndarray, values: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    return _probability(np.bincount(rows, values * link.words[features], n) + earlier @ link.earlier + link.bias)


def best_threshold(chances: np.ndarray, target: np.ndarray, clean_loss: float = CLEAN_LOSS) -> float:
    """Where the share found of the documents in question exceeds the share of wrong alarms the most; 0.5 without a choice.

    At most ``clean_loss`` of the other documents may reach the threshold. It lies halfway
    to the next lower probability, since new documents fall between those seen.
    """
    if not 0 < target.sum() < len(target):
        return 0.5
    order = np.argsort(-chances, kind="stable")
    ranked, hit = chances[order], target[order] > 0
    ends = np.flatnonzero(np.diff(ranked, append=-1.0))
    wrong = np.cumsum(~hit)[ends] / (~hit).sum()
    gain = np.where(wrong <= clean_loss, np.cumsum(hit)[ends] / hit.sum() - wrong, -1.0)
    if gain.max() < 0:
        return float(np.nextafter(ranked[0], 2))
    at = ends[gain.argmax()]
    return float((ranked[at] + (ranked[at + 1] if at + 1 < len(ranked) else 0.0)) / 2)


def fit_chain(lengths: np.ndarray, features: np.ndarray, values: np.ndarray, targets: dict[str, np.ndarray], folds: int = 3) -> Chain:
    """Fit the chain to documents, given the number of features of each, and all features and values in a row.

    The threshold of the last category comes from its out-of-fold predictions.
    """
    n = len(lengths)
    used = np.bincount(features, minlength=FEATURES) >= max(1, min(LEAST_DOCUMENTS, n // 50))
    kept = used[features]
    rows = np.repeat(np.arange(n, dtype=np.int32), lengths)[kept]
    features, values = (np.cumsum(used, dtype=np.int32) - 1)[features[kept]], values[kept]
    fold, earlier, links, threshold = np.arange(n) % folds, np.empty((n, 0)), [], 0.5
    for target in targets.values():
        target = target.astype(float)
        links.append(_fit(rows, features, values, earlier, target))
        links[-1].words = np.pad(links[-1].words, (0, int(used.sum()) - len(links[-1].words)))
        unseen = np.zeros(n)
        for out in range(folds):
            inside = fold != out
            number, mine = np.cumsum(inside) - 1, inside[rows]
            part = _fit(number[rows[mine]], features[mine], values[mine], earlier[inside], target[inside])
            part.words = np.pad(part.words, (0, int(used.sum()) - len(part.words)))
            unseen[~inside] = _score(part, n, rows, features, values, earlier)[~inside]
        earlier = np.column_stack([earlier, unseen])
        threshold = best_threshold(unseen, target)
    return Chain(list(targets), links, used, threshold)


def train(docs: DataFrame, labels: DataFrame, categories: dict[str, str] | None = None, id_column: str = "doc_id",
          text_column: str = "text", documents: int = LABELLED_DOCUMENTS) -> Chain:
    """Fit the chain to at most ``documents`` labelled documents.

    ``categories`` gives each category, in order, as a condition on ``labels``. Rows where
    one is null are left out, as are labels without document. Without labels, or with one
    value only, a category gets its mean everywhere.
    """
    categories = categories or CATEGORIES
    chosen = (labels.select(F.col(id_column).alias("id"), *[F.expr(c).alias(f"is_{i}") for i, c in enumerate(categories.values())])
              .dropna().orderBy(F.xxhash64("id"), "id").limit(documents))
    names = [f"is_{i}" for i in range(len(categories))]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, values = [], []
            for n, text, feature, value in document_features(batch.column("text")):
                cuts = np.searchsorted(text, np.arange(1, n))
                features += np.split(feature.astype(np.int32), cuts)
                values += np.split(value.astype(np.float32), cuts)
            yield pa.RecordBatch.from_arrays([batch.column("id").cast(pa.string()), *[batch.column(c) for c in names],
                                              pa.array(features, pa.list_(pa.int32())), pa.array(values, pa.list_(pa.float32()))],
                                             ["id", *names, "features", "values"])

    schema = f"id string, {', '.join(f'{c} boolean' for c in names)}, features array<int>, values array<float>"
    sample = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(chosen), "id")
    rows = sample.select("id", *names, "text").mapInArrow(read, schema).toArrow().sort_by("id")
    targets = {c: rows[n].to_numpy().astype(bool) for c, n in zip(categories, names, strict=True)}
    lengths, flat = (np.concatenate([np.empty(0, t), *(v.to_numpy(zero_copy_only=False) for v in chunks)]).astype(t) for t, chunks in (
        (np.int64, [c.value_lengths() for c in rows["features"].chunks]), (np.int32, [c.flatten() for c in rows["features"].chunks])))
    values = np.concatenate([np.empty(0, np.float32), *(c.flatten().to_numpy() for c in rows["values"].chunks)])
    del rows
    return fit_chain(lengths, flat, values, targets)


def score(docs: DataFrame, chain: Chain, text_column: str = "text", threshold: float | None = None) -> DataFrame:
    """Add ``toxicity``, the probability of each category, and ``toxic``, whether the last one reaches the threshold.

    The threshold is the chain's own unless one is given. Both replace columns of these names. A text that is null or has no letters is not toxic;
    its probabilities are 0. Whole texts are read, where they are.
    """
    n_links = len(chain.links)
    threshold = chain.threshold if threshold is None else threshold

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.cumsum(chain.used) - 1
        for batch in batches:
            chances = [np.empty((0, n_links))]
            for n, text, feature, value in document_features(batch.column(text_column), chain.used):
                found = np.empty((n, 0))
                for link in chain.links:
                    found = np.column_stack([found, _score(link, n, text, place[feature], value, found)])
                known = np.bincount(text, minlength=n) > 0
                chances.append(found * known[:, None])
            chances = np.concatenate(chances)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(chances), pa.list_(pa.float64())), pa.array(chances[:, -1] >= threshold)],
                                             [*batch.schema.names, "toxicity", "toxic"])

    docs = docs.drop("toxicity", "toxic")
    schema = T.StructType([*docs.schema.fields, T.StructField("toxicity", T.ArrayType(T.DoubleType())), T.StructField("toxic", T.BooleanType())])
    scored = docs.mapInArrow(judge, schema)
    return scored.withColumn("toxicity", F.struct(*[F.col("toxicity")[i].alias(c) for i, c in enumerate(chain.categories)]))
