"""Alignment of two tokenizers over a corpus: which tokens of one cover the same text as which of the other.

The byte offsets at which tokens of both end cut a text into groups. In most groups one
token of A stands opposite the token of B with the same bytes, which a table made once
from the vocabularies tells. Those are counted in one vector of A's vocabulary length;
only the pairs of irregular groups are shuffled.
"""

from __future__ import annotations

import functools
import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.llm.arrays import summed
from lapse.session import join_path, new_run_path

BLOCK_CHARS = 1 << 21
HOT_PAIRS = 1 << 16
# The split pattern of the byte-level vocabulary, as its publisher gives it.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LONG_SPACE = re.compile(r"\s{20000}")
_SCHEMA = ("row long, {id}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "same array<int>, same_times array<int>, pairs array<long>, pair_times array<int>")


def _byte_alphabet() -> dict[str, int]:
    """The byte for each character of a byte-level vocabulary: printable ones stand for themselves, the rest follow from U+0100."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenizerPair:
    """Both tokenizers, the bytes of their tokens, and for each id of A the id of B with the same bytes (or -1)."""

    def __init__(self, path_a: str, path_b: str) -> None:
        with open(path_a, encoding="utf-8") as f:
            stored = json.load(f)
        special = {t["content"] for t in stored["added_tokens"]}
        alphabet = _byte_alphabet()
        ranks = {bytes(alphabet[c] for c in t): i for t, i in stored["model"]["vocab"].items() if t not in special}
        self.fast_a = tiktoken.Encoding("a", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.plain_a = tokenizers.Tokenizer.from_file(path_a)
        self.plain_a.encode_special_tokens = True
        self.b = b = sentencepiece.SentencePieceProcessor(model_file=path_b)
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes_a[i] = token
        self.bytes_b = [bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
                        for i in range(b.get_piece_size())]
        # Of two B tokens with equal bytes, a piece of text goes before a single byte.
        order = sorted((i for i in range(len(self.bytes_b)) if not b.is_control(i) and not b.is_unknown(i)), key=lambda i: (not b.is_byte(i), i))
        ids = {self.bytes_b[i]: i for i in reversed(order)}
        self.same = np.array([ids.get(t, -1) for t in self.bytes_a], np.int64)
        self.length_a, self.length_b = (np.array([len(t) for t in v], np.int64) for v in (self.bytes_a, self.bytes_b))
        self.text_a = np.array([b"%d%s" % (i, end) for end in (b",", b"|") for i in range(len(self.bytes_a))], object)
        self.text_b = np.array([b"%d%s" % (i, end) for end in (b",", b";") for i in range(len(self.bytes_b))], object)

    def encode_a(self, text: str) -> list[int]:
        """Ids of A. The faster library runs out of stack on very long white space."""
        if len(text) > 20000 and _LONG_SPACE.search(text):
            return self.plain_a.encode(text, add_special_tokens=False).ids
        return self.fast_a.encode_ordinary(text)


@functools.lru_cache(maxsize=2)
def load_pair(path_a: str, path_b: str) -> TokenizerPair:
    """Both tokenizers, loaded once in each process."""
    return TokenizerPair(path_a, path_b)


def _within(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values between consecutive bounds."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def _counted(row: np.ndarray, code: np.ndarray, codes: int, rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct codes of each row with how often they occur, and the bounds of each row's codes."""
    keys, times = np.unique(row * codes + code, return_counts=True)
    return keys % codes, times, np.searchsorted(keys, np.arange(rows + 1) * codes)


def align_texts(pair: TokenizerPair, texts: list[str]) -> tuple[list, ...]:
    """Token, group and link counts, digest, same-bytes ids and irregular pairs of each text."""
    rows = len(texts)
    ids_a = [pair.encode_a(" " + t) if t else [] for t in texts]
    ids_b = pair.b.encode(texts, num_threads=1) if texts else []
    for i, text in enumerate(texts):
        whole = (" " + text).encode() if text else b""
        if b"".join(map(pair.bytes_a.__getitem__, ids_a[i])) != whole or b"".join(map(pair.bytes_b.__getitem__, ids_b[i])) != whole:
            ids_a[i], ids_b[i] = [], []
    bound_a, bound_b = (np.cumsum([0, *map(len, ids)]) for ids in (ids_a, ids_b))
    a, b = (np.fromiter(chain.from_iterable(ids), np.int64, n[-1]) for ids, n in ((ids_a, bound_a), (ids_b, bound_b)))
    end_a, end_b = np.cumsum(pair.length_a[a]), np.cumsum(pair.length_b[b])
    # Both tokenizers cover the same bytes, so the offsets of all texts can run on.
    first, last = np.searchsorted(end_b, end_a - pair.length_a[a], "right"), np.searchsorted(end_b, end_a)
    cut_a = end_b[last] == end_a
    cut_b = end_a[np.searchsorted(end_a, end_b)] == end_b
    group_a, group_b = np.cumsum(cut_a) - cut_a, np.cumsum(cut_b) - cut_b
    size_a, size_b = np.bincount(group_a), np.bincount(group_b)
    links = last - first + 1

    row_a = np.repeat(np.arange(rows), np.diff(bound_a))
    regular = (size_a[group_a] == 1) & (size_b[group_a] == 1) & (pair.same[a] == b[first])
    odd = np.flatnonzero(~regular)
    source = np.repeat(odd, links[odd])
    opposite = b[first[source] + np.arange(len(source)) - np.repeat(np.cumsum(links[odd]) - links[odd], links[odd])]
    # Tokens with the same bytes can also overlap, shifted, inside an irregular group.
    alike = pair.same[a[source]] == opposite
    same = _counted(np.concatenate([row_a[regular], row_a[source[alike]]]), np.concatenate([a[regular], a[source[alike]]]), len(pair.bytes_a), rows)
    width = len(pair.bytes_b)
    other = source[~alike]
    pairs = _counted(row_a[other], a[other] * width + opposite[~alike], len(pair.bytes_a) * width, rows)

    merged = np.empty(len(a) + len(b), object)
    merged[np.arange(len(a)) + (np.cumsum(size_b) - size_b)[group_a]] = pair.text_a[a + cut_a * len(pair.bytes_a)]
    merged[np.arange(len(b)) + np.cumsum(size_a)[group_b]] = pair.text_b[b + cut_b * width]
    both = bound_a + bound_b
    digests = [hashlib.sha256(b"".join(merged[lo:hi])[:-1]).hexdigest() if hi > lo else "" for lo, hi in zip(both[:-1], both[1:])]
    return np.diff(bound_a), np.diff(bound_b), _within(cut_a, bound_a), _within(links, bound_a), digests, same, pairs


def _lists(counted: tuple[np.ndarray, np.ndarray, np.ndarray], dtype: type) -> list[pa.Array]:
    values, times, bounds = counted
    return [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(v.astype(t))) for v, t in ((values, dtype), (times, np.int32))]


@dataclass
class Alignment:
    """Aligned documents, and in how many of them each pair of tokens is linked."""

    documents: DataFrame        # one row a document, see _SCHEMA
    pair: tuple[str, str]
    same: np.ndarray            # documents that link an id of A with the id of B that has the same bytes
    others: DataFrame           # all other pairs: a_id * size of B's vocabulary + b_id, documents
    total: int                  # sum of the documents of ``others``


def align(docs: DataFrame, path_a: str, path_b: str, id_column: str = "doc_id", text_column: str = "text") -> Alignment:
    """Tokenize the whole texts with both tokenizers, find the groups and count the linked pairs.

    A's texts start with a space, which B adds itself. Texts that are null or empty, or that
    a tokenizer doesn't reproduce byte by byte, have no tokens. Repeated ids and texts stay
    rows of their own and count as documents of their own.
    """
    spark = docs.sparkSession
    schema = _SCHEMA.format(id=f"`{id_column}` {docs.schema[id_column].dataType.simpleString()}")
    names = [c.split()[0].strip("`") for c in schema.split(", ")]
    folder = new_run_path(spark, "alignment")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = load_pair(path_a, path_b)
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            lo = 0
            while lo < len(texts):
                hi, size = lo, 0
                while hi < len(texts) and (hi == lo or size + len(texts[hi]) <= BLOCK_CHARS):
                    size += len(texts[hi])
                    hi += 1
                *numbers, digests, same, pairs = align_texts(pair, texts[lo:hi])
                part = batch.slice(lo, hi - lo)
                yield pa.RecordBatch.from_arrays([part.column("row"), part.column(id_column), *map(pa.array, numbers), pa.array(digests, pa.string()),
                                                  *_lists(same, np.int32), *_lists(pairs, np.int64)], names)
                lo = hi

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column), F.col(text_column).alias("text"))
    rows.mapInArrow(run, schema).write.option("compression", "zstd").parquet(join_path(folder, "documents"))
    documents = spark.read.parquet(join_path(folder, "documents"))

    size = len(load_pair(path_a, path_b).bytes_a)

    def same_counts(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        return sum((np.bincount(b.column("same").flatten(), minlength=size) for b in batches), np.zeros(size, np.int64))

    def pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, times = np.unique(batch.column("pairs").flatten(), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(times, pa.int64())], ["pair", "documents"])

    same = summed(documents.select("same"), same_counts, (size,), np.int64)
    (documents.select("pairs").mapInArrow(pair_counts, "pair long, documents long").groupBy("pair").agg(F.sum("documents").alias("documents"))
     .write.parquet(join_path(folder, "pairs")))
    others = spark.read.parquet(join_path(folder, "pairs"))
    return Alignment(documents, (path_a, path_b), same, others, others.agg(F.coalesce(F.sum("documents"), F.lit(0))).first()[0])


def linked_pairs(found: Alignment) -> DataFrame:
    """All linked pairs of the corpus: ``a_id``, ``b_id`` and the number of ``documents`` that link them."""
    pair = load_pair(*found.pair)
    width = len(pair.bytes_b)
    used = np.flatnonzero(found.same)
    spark = found.others.sparkSession
    same = spark.createDataFrame([(int(i), int(pair.same[i]), int(found.same[i])) for i in used], "a_id int, b_id int, documents long")
    return same.union(found.others.select(F.expr(f"int(pair div {width})"), F.expr(f"int(pair % {width})"), "documents"))


def link_support(found: Alignment, id_column: str = "doc_id") -> DataFrame:
    """How well the corpus supports each document's links.

    Adds to the document's numbers ``count_sum``, the sum over its links of the number of
    documents with that pair, and ``n_best``, its links whose pair is the most frequent one
    of their A token, ties included. A pair that owns more than a HOT_PAIRS-th of all
    irregular entries, of which there are fewer than HOT_PAIRS, is looked up inside the
    tasks; only the entries of rarer pairs are shuffled.
    """
    width = len(load_pair(*found.pair).bytes_b)
    best = found.same.copy()
    for a, documents in found.others.groupBy(F.expr(f"pair div {width}").alias("a")).agg(F.max("documents")).collect():
        best[a] = max(best[a], documents)
    hot = F.col("documents") > found.total / HOT_PAIRS
    known = np.array(sorted(map(tuple, found.others.where(hot).collect())), np.int64).reshape(-1, 2)
    same = found.same

    def looked_up(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents of each pair (0 if it is rare), and whether it is known."""
        if not len(known):
            return np.zeros(len(pairs), np.int64), np.zeros(len(pairs), bool)
        at = np.minimum(np.searchsorted(known[:, 0], pairs), len(known) - 1)
        hit = known[at, 0] == pairs
        return np.where(hit, known[at, 1], 0), hit

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = np.zeros((2, batch.num_rows), np.int64)
            for values, times in (("same", "same_times"), ("pairs", "pair_times")):
                codes, often = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in (values, times))
                bounds = np.concatenate([[0], np.cumsum(batch.column(values).value_lengths())])
                documents, a = (same[codes], codes) if values == "same" else (looked_up(codes)[0], codes // width)
                total[0] += _within((documents == best[a]) * often, bounds)
                total[1] += _within(documents * often, bounds)
            yield pa.RecordBatch.from_arrays([batch.column("row"), *map(pa.array, total)], ["row", "near_best", "near_sum"])

    def far(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, often = (batch.column(c).flatten().to_numpy() for c in ("pairs", "pair_times"))
            rare = ~looked_up(codes)[1]
            row = np.repeat(batch.column("row").to_numpy(), batch.column("pairs").value_lengths().to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(v[rare]) for v in (row, codes, often)], ["row", "pair", "times"])

    spark = found.documents.sparkSession
    top = F.broadcast(spark.createDataFrame([(int(a), int(n)) for a, n in enumerate(best) if n], "a long, top long"))
    rare_pairs = found.others.where(~hot).withColumn("a", F.expr(f"pair div {width}")).join(top, "a").select("pair", "documents", (F.col("documents") == F.col("top")).alias("is_best"))
    rare = (found.documents.select("row", "pairs", "pair_times").mapInArrow(far, "row long, pair long, times int").join(rare_pairs, "pair")
            .groupBy("row").agg(F.sum(F.when(F.col("is_best"), F.col("times")).otherwise(0)).alias("far_best"), F.sum(F.col("times") * F.col("documents")).alias("far_sum")))
    scored = found.documents.select("row", "same", "same_times", "pairs", "pair_times").mapInArrow(near, "row long, near_best long, near_sum long")
    either = lambda name: (F.coalesce(f"near_{name}", F.lit(0)) + F.coalesce(f"far_{name}", F.lit(0))).cast("long")
    return (found.documents.select("row", id_column, "n_a", "n_b", "n_groups", "n_links", "groups_sha256").join(scored, "row").join(rare, "row", "left")
            .select(id_column, "n_a", "n_b", "n_groups", "n_links", either("best").alias("n_best"), either("sum").alias("count_sum"), "groups_sha256"))
