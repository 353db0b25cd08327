"""Language identification by a bidirectional gated recurrent network over bytes.

One network reads each stretch of text forwards, another backwards; their states give
language probabilities at every byte, and a document's are the mean over its bytes.
The network is trained in NumPy by backpropagation through time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.llm.words import text_blocks

STATES, STRETCH = 8, 64
"""Size of each direction's state, and bytes that are read as one sequence."""
SAMPLE_DOCUMENTS = 6000
"""Most documents that training sees, one passage of each; they are chosen by a hash of the id."""
PASSAGE = 256
BLOCK_BYTES = 1 << 18


@dataclass
class Network:
    """Weights: input (direction, gates, byte), state (direction, gates, state), and output.

    The gates are reset, update and candidate. Their curve is x / (1 + |x|), which has the
    shape of the usual hyperbolic tangent and takes a tenth of its time.
    """

    languages: list[str]
    read: np.ndarray
    recur: np.ndarray
    offset: np.ndarray
    out: np.ndarray
    bias: np.ndarray

    def parameters(self) -> list[np.ndarray]:
        return [self.read, self.recur, self.offset, self.out, self.bias]


def new_network(languages: Sequence[str], states: int = STATES, seed: int = 7) -> Network:
    random = np.random.default_rng(seed)
    normal = lambda scale, *shape: (random.standard_normal(shape) * scale).astype(np.float32)
    return Network(list(languages), normal(0.3, 2, 3 * states, 256), normal(0.4 / np.sqrt(states), 2, 3 * states, states),
                   np.zeros((2, 3 * states, 1), np.float32), normal(0.3, 2, len(languages), states), np.zeros((len(languages), 1), np.float32))


def _bend(x: np.ndarray) -> None:
    """Replace x by x / (1 + |x|)."""
    size = np.abs(x)
    size += 1
    x /= size


def _states(net: Network, way: int, text: np.ndarray, keep: list | None = None) -> np.ndarray:
    """The state after each byte; text is (byte, sequence). ``keep`` gets what training needs."""
    n = net.recur.shape[2]
    steps = range(len(text)) if way == 0 else range(len(text) - 1, -1, -1)
    every = np.empty((len(text), n, text.shape[1]), np.float32)
    state = np.zeros((n, text.shape[1]), np.float32)
    gates = np.empty((3 * n, text.shape[1]), np.float32)
    for t in steps:
        np.take(net.read[way], text[t], axis=1, out=gates, mode="clip")
        inner = net.recur[way] @ state
        inner += net.offset[way]
        switch = gates[:2 * n]
        switch += inner[:2 * n]
        _bend(switch)
        switch *= 0.5
        switch += 0.5
        fresh = gates[2 * n:]
        fresh += switch[:n] * inner[2 * n:]
        _bend(fresh)
        if keep is not None:
            keep.append((t, state, gates.copy(), inner[2 * n:].copy()))
        state = np.subtract(state, fresh, out=every[t])
        state *= switch[n:]
        state += fresh
    return every


def byte_probabilities(net: Network, text: np.ndarray) -> np.ndarray:
    """Probability of each language at each byte: (byte, language, sequence)."""
    scores = np.matmul(net.out[0], _states(net, 0, text))
    scores += np.matmul(net.out[1], _states(net, 1, text))
    scores += net.bias
    scores -= scores.max(1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(1, keepdims=True)
    return scores


def _gradients(net: Network, text: np.ndarray, language: np.ndarray) -> tuple[float, list[np.ndarray]]:
    """Mean loss over bytes and its gradients, by backpropagation through time."""
    n, size = net.recur.shape[2], text.size
    kept: tuple[list, list] = ([], [])
    states = [_states(net, way, text, kept[way]) for way in (0, 1)]
    scores = sum(np.matmul(net.out[way], states[way]) for way in (0, 1)) + net.bias
    scores = np.exp(scores - scores.max(1, keepdims=True))
    scores /= scores.sum(1, keepdims=True)
    at = np.arange(text.shape[1])
    loss = -np.log(scores[:, language, at] + 1e-9).mean()
    scores[:, language, at] -= 1
    scores /= size
    grads = [np.zeros_like(p) for p in net.parameters()]
    grads[4][:] = scores.sum((0, 2))[:, None]
    for way in (0, 1):
        grads[3][way] = np.einsum("tcb,tsb->cs", scores, states[way], optimize=True)
        back = np.zeros((n, text.shape[1]), np.float32)
        for t, before, gates, inner in reversed(kept[way]):
            back = back + net.out[way].T @ scores[t]
            reset, update, fresh = gates[:n], gates[n:2 * n], gates[2 * n:]
            d_fresh = back * (1 - update) * (1 - np.abs(fresh)) ** 2
            d_update = back * (before - fresh) * (1 - np.abs(2 * update - 1)) ** 2 / 2
            d_reset = d_fresh * inner * (1 - np.abs(2 * reset - 1)) ** 2 / 2
            at_gates = np.concatenate([d_reset, d_update, d_fresh])
            at_inner = np.concatenate([d_reset, d_update, d_fresh * reset])
            order = np.argsort(text[t], kind="stable")
            seen, first = np.unique(text[t][order], return_index=True)
            grads[0][way][:, seen] += np.add.reduceat(at_gates[:, order], first, axis=1)
            grads[1][way] += at_inner @ before.T
            grads[2][way] += at_inner.sum(1, keepdims=True)
            back = back * update + net.recur[way].T @ at_inner
    return float(loss), grads


def train(passages: Sequence[bytes], languages: Sequence[str], steps: int = 250, batch: int = 256, rate: float = 0.02, seed: int = 7) -> Network:
    """Fit a network to passages and their languages, with Adam on random stretches."""
    names = sorted(set(languages))
    net = new_network(names, seed=seed)
    random = np.random.default_rng(seed)
    target = np.array([names.index(x) for x in languages])
    texts = [np.frombuffer(p.ljust(STRETCH), np.uint8) for p in passages]
    first, second = ([np.zeros_like(p) for p in net.parameters()] for _ in range(2))
    for step in range(1, steps + 1 if len(names) > 1 else 1):
        chosen = random.integers(len(texts), size=batch)
        starts = [random.integers(len(texts[i]) - STRETCH + 1) for i in chosen]
        text = np.stack([texts[i][s:s + STRETCH] for i, s in zip(chosen, starts, strict=True)], axis=1)
        _, grads = _gradients(net, text, target[chosen])
        norm = max(1.0, np.sqrt(sum(float((g * g).sum()) for g in grads)))
        now = rate * min(1, 2 * (1 - step / (steps + 1)))
        for p, g, m, v in zip(net.parameters(), grads, first, second, strict=True):
            g = g / norm
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= now * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return net


def document_probabilities(net: Network, column: pa.Array) -> Iterator[np.ndarray]:
    """For blocks of texts the mean probabilities over all bytes: (text, language). Empty texts have zeros."""
    for _, _, data, bounds in text_blocks(column, BLOCK_BYTES):
        total = np.zeros((len(bounds) - 1, len(net.languages)))
        sizes = np.diff(bounds)
        parts = -(-sizes // STRETCH)
        owner = np.repeat(np.arange(len(sizes)), parts)
        starts = bounds[owner] + STRETCH * (np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts))
        for lo in range(0, len(owner), BLOCK_BYTES // STRETCH):
            start, own = starts[lo:lo + BLOCK_BYTES // STRETCH], owner[lo:lo + BLOCK_BYTES // STRETCH]
            at = start + np.arange(STRETCH)[:, None]
            inside = at < bounds[own + 1]
            text = np.where(inside, data[np.minimum(at, len(data) - 1)], np.uint8(32))
            chances = np.einsum("tcb,tb->cb", byte_probabilities(net, text), inside.astype(np.float32))
            for c in range(len(total[0])):
                total[:, c] += np.bincount(own, chances[c], len(total))
        yield total / np.maximum(sizes, 1)[:, None]


def training_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang",
                      documents: int = SAMPLE_DOCUMENTS) -> tuple[list[bytes], list[str]]:
    """A passage from a random place of at most ``documents`` labelled documents."""
    start = F.pmod(F.xxhash64(id_column, F.lit(1)), F.greatest(F.length(text_column) - PASSAGE, F.lit(1))) + 1
    rows = (docs.where(F.col(language_column).isNotNull() & F.col(text_column).rlike(r"\p{L}"))
            .select(F.xxhash64(id_column).alias("h"), F.col(language_column).alias("lang"),
                    F.substring(F.col(text_column), start.cast("int"), F.lit(PASSAGE)).alias("passage"))
            .orderBy("h", "passage").limit(documents).collect())
    return [r["passage"].encode() for r in rows], [r["lang"] for r in rows]


def identify(docs: DataFrame, net: Network, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The language of every whole text.

    Returns the id, ``lang_pred`` and ``score`` (its mean probability), one row per input row. A text
    that is null or has no letter is ``und`` with score 0. Nothing but the text is read.
    """
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(net.languages)
        for batch in batches:
            chances = np.concatenate([np.empty((0, len(names))), *document_probabilities(net, batch.column("text"))])
            best, letters = chances.argmax(1), batch.column("letters").to_numpy(zero_copy_only=False).astype(bool)
            score = np.clip(chances[np.arange(len(best)), best], 0, 1)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.where(letters, names[best], "und"), pa.string()),
                                              pa.array(np.where(letters, score, 0.0))], ["id", "lang_pred", "score"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                       F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    return rows.mapInArrow(label, f"id {rows.schema['id'].dataType.simpleString()}, lang_pred string, score double").withColumnRenamed("id", id_column)
