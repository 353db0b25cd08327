"""Repeated passages: remove words that an earlier document already has in a long enough run.

A window is ``window`` consecutive words of one document. Consecutive windows that
share a minimiser (the least hash among their short runs of words) lie in one
stretch of text, which travels as one packed string to the minimiser's bucket. Equal
windows have equal minimisers, so they meet there, and one sort of a bucket shows
which windows start in more than one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapse.llm.words import SECOND_BASE, mix, spans, text_blocks, window_hashes, word_hashes
from lapse.session import cut_lineage

RUN = 2
"""Words in the runs among which a minimiser is chosen."""
BUCKET_WINDOWS = 2_000_000
"""A bucket with more windows than this is counted by a distributed aggregation instead of in memory."""
ID_BITS = 1 << 26
"""Size of the bitmap that tells most documents without repeats from the others: 8 MB at most."""
_PACK = np.dtype([("id", "<i8"), ("text_key", "<i8"), ("start", "<i4"), ("bytes", "<i4")])
_FLAGS = "id long, text_key long, start int, n int, hash1 long, hash2 long"


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    step = 1
    while 2 * step <= width:
        x = np.minimum(x[:-step], x[step:])
        step *= 2
    return np.minimum(x[:len(x) - (width - step)], x[width - step:]) if width > step else x


def pack(batch: pa.RecordBatch, window: int, buckets: int) -> pa.RecordBatch:
    """Cut the texts into stretches of windows that share a bucket, and pack these by bucket.

    Stretches overlap and have about three times the size of the texts, so they are copied for one bucket at a time.
    """
    ids, keys = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "text_key"))
    heads, begins, where, before = [], [], [], 0
    for lo, _, data, bounds in text_blocks(batch.column("text")):
        offset, before = before, before + len(data)
        starts, ends, first = spans(data, bounds)
        if len(starts) < window:
            continue
        runs = window_hashes(word_hashes(data, starts, ends), RUN)
        bucket = (mix(_sliding_min(runs, window - RUN + 1)) % np.uint64(buckets)).astype(np.int32)
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(first))[:len(bucket)]
        at = np.arange(len(bucket))
        at = at[at + window <= first[text + 1]]  # windows do not run into the next text
        if not len(at):
            continue
        new = np.ones(len(at), bool)
        new[1:] = (bucket[at[1:]] != bucket[at[:-1]]) | (text[at[1:]] != text[at[:-1]])
        head = at[new]
        tail = at[np.append(np.flatnonzero(new)[1:] - 1, len(at) - 1)] + window - 1
        packed = np.empty(len(head), _PACK)
        packed["id"], packed["text_key"] = ids[lo + text[head]], keys[lo + text[head]]
        packed["start"], packed["bytes"] = head - first[text[head]], ends[tail] - starts[head]
        heads.append(packed)
        begins.append(offset + starts[head])
        where.append(bucket[head])
    codec, rows = pa.Codec("zstd", 3), ([], [], [], [])
    if heads:
        heads, begins, where = map(np.concatenate, (heads, begins, where))
        _, _, data, _ = next(text_blocks(batch.column("text"), before))
        order = np.argsort(where, kind="stable")
        cuts = np.flatnonzero(np.diff(where[order], prepend=-1))
        for found in np.split(order, cuts[1:]):
            stretches = heads[found]
            sizes = stretches["bytes"].astype(np.int64)
            head = b"".join(stretches[c].tobytes() for c in _PACK.names)  # by column, which packs better
            body = data[np.arange(sizes.sum()) + np.repeat(begins[found] - (np.cumsum(sizes) - sizes), sizes)].tobytes()
            rows[0].append(int(where[found[0]]))
            rows[1].append(len(head))
            rows[2].append(len(head) + len(body))
            rows[3].append(codec.compress(head + body, asbytes=True))
    return pa.RecordBatch.from_arrays([pa.array(r, t) for r, t in zip(rows, (pa.int32(), pa.int32(), pa.int32(), pa.binary()), strict=True)],
                                      ["bucket", "head", "size", "packed"])


def _windows(head: int, size: int, packed: bytes, window: int) -> pd.DataFrame:
    """All windows of one packed string."""
    raw = pa.Codec("zstd").decompress(packed, size)
    stretches, at = np.empty(head // _PACK.itemsize, _PACK), 0
    for column in _PACK.names:
        stretches[column] = np.frombuffer(raw, _PACK[column], len(stretches), at)
        at += stretches[column].nbytes
    bounds = np.concatenate(([0], np.cumsum(stretches["bytes"], dtype=np.int64)))
    starts, ends, first = spans(data := np.frombuffer(raw, np.uint8, offset=head), bounds)
    words = word_hashes(data, starts, ends)
    stretch = np.repeat(np.arange(len(stretches)), np.diff(first))[:max(0, len(words) - window + 1)]
    at = np.arange(len(stretch))
    at = at[at + window <= first[stretch + 1]]
    stretch = stretch[at]
    return pd.DataFrame({"id": stretches["id"][stretch], "text_key": stretches["text_key"][stretch],
                         "start": stretches["start"][stretch] + (at - first[stretch]).astype(np.int32),
                         "hash1": window_hashes(words, window)[at].view(np.int64),
                         "hash2": window_hashes(words, window, SECOND_BASE)[at].view(np.int64)})


def _repeated(found: pd.DataFrame) -> pa.RecordBatch:
    """Runs of windows that also start in a document with a smaller id."""
    order = np.argsort(found["hash1"].to_numpy(), kind="stable")
    one, two = found["hash1"].to_numpy()[order], found["hash2"].to_numpy()[order]
    if ((one[1:] == one[:-1]) & (two[1:] != two[:-1])).any():
        order = np.lexsort((found["hash2"].to_numpy(), found["hash1"].to_numpy()))
        one, two = found["hash1"].to_numpy()[order], found["hash2"].to_numpy()[order]
    new = np.append(True, (one[1:] != one[:-1]) | (two[1:] != two[:-1]))
    ids = found["id"].to_numpy()[order]
    least = np.minimum.reduceat(ids, np.flatnonzero(new))[np.cumsum(new) - 1]
    late = found.iloc[np.sort(order[ids > least])]
    return _runs(late)


def _runs(late: pd.DataFrame) -> pa.RecordBatch:
    """Join windows that follow one another in the same text."""
    ids, keys, starts = (late[c].to_numpy() for c in ("id", "text_key", "start"))
    new = np.flatnonzero(np.append(True, (ids[1:] != ids[:-1]) | (keys[1:] != keys[:-1]) | (starts[1:] != starts[:-1] + 1))[:len(ids)])
    length = np.diff(np.append(new, len(ids))).astype(np.int32)
    none = pa.nulls(len(new), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(ids[new]), pa.array(keys[new]), pa.array(starts[new], pa.int32()), pa.array(length), none, none],
                                      ["id", "text_key", "start", "n", "hash1", "hash2"])


def repeated_runs(docs: DataFrame, window: int = 13, buckets: int | None = None) -> DataFrame:
    """Runs of windows whose words also start in a document with a smaller id.

    ``docs`` has ``id`` (long), ``text_key`` (a hash of the text) and ``text``. Returns id,
    text_key, ``start`` (word number of the first window) and ``n`` (windows).
    """
    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = buckets or 8 * partitions

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pack(batch, window, buckets)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, held, n, large = None, [], 0, False
        for batch in batches:
            for b, head, size, packed in zip(*(batch.column(c).to_pylist() for c in ("bucket", "head", "size", "packed")), strict=True):
                if b != bucket:
                    if held:
                        yield _repeated(pd.concat(held))
                    bucket, held, n, large = b, [], 0, False
                found = _windows(head, size, packed, window)
                held.append(found)
                n += len(found)
                large = large or n > BUCKET_WINDOWS
                if large:
                    for part in held:
                        yield pa.RecordBatch.from_pandas(part.assign(n=np.int32(1))[["id", "text_key", "start", "n", "hash1", "hash2"]],
                                                         preserve_index=False)
                    held = []
        if held:
            yield _repeated(pd.concat(held))

    packed = docs.mapInArrow(send, "bucket int, head int, size int, packed binary")
    found = cut_lineage(packed.repartition(partitions, "bucket").sortWithinPartitions("bucket").mapInArrow(count, _FLAGS))
    crowded = found.where("hash1 is not null")
    least = crowded.groupBy("hash1", "hash2").agg(F.min("id").alias("least"))
    late = crowded.join(least, ["hash1", "hash2"]).where("id > least")
    columns = ["id", "text_key", "start", "n"]
    return found.where("hash1 is null").select(columns).union(late.select(columns))


def mark_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 13,
                 buckets: int | None = None) -> DataFrame:
    """Add ``repeated_runs`` to each row: array of (start, n), null where no word is repeated.

    A row removes each word that lies in a window whose words also start in a document
    with a smaller id; windows are judged on the input. Null text has no words. Rows
    without id neither lose words nor make others lose any. Rows that repeat an id
    count as one document, each with its own text. All columns stay as they are.
    """
    return _with_runs(docs, _runs_by_text(docs, id_column, text_column, window, buckets), id_column, text_column)


def _runs_by_text(docs: DataFrame, id_column: str, text_column: str, window: int, buckets: int | None = None) -> DataFrame:
    """The repeated runs of each id and text."""
    keyed = docs.select(F.col(id_column).cast("long").alias("id"), F.xxhash64(text_column).alias("text_key"),
                        F.col(text_column).alias("text"))
    return (repeated_runs(keyed.where("id is not null and text is not null"), window, buckets)
            .groupBy("id", "text_key").agg(F.collect_set(F.struct("start", "n")).alias("repeated_runs"))
            .select(F.col("id").alias("__id"), F.col("text_key").alias("__key"), "repeated_runs"))


def _with_runs(docs: DataFrame, runs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    joined = docs.join(runs, (docs[id_column].cast("long") == F.col("__id")) & (F.xxhash64(docs[text_column]) == F.col("__key")), "left")
    return joined.select(*[docs[c] for c in docs.columns], "repeated_runs")


def _possibly_in(docs: DataFrame, ids: DataFrame, id_column: str) -> DataFrame:
    """Add ``__possible``: false only for documents whose id is not among ``ids``.

    A bitmap of hashed ids goes to the documents, so that their texts stay where they are.
    """
    def bit(column: str) -> Column:
        return F.pmod(F.xxhash64(F.col(column).cast("long")), F.lit(ID_BITS)) + 1

    bits = ids.groupBy(F.bitmap_bucket_number(bit("__id")).alias("__part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit("__id"))).alias("__bits"))
    at = F.bitmap_bit_position(bit(id_column))
    byte = F.conv(F.hex(F.substring("__bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = docs.withColumn("__part", F.bitmap_bucket_number(bit(id_column))).join(F.broadcast(bits), "__part", "left")
    return found.select(*docs.columns, F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False)).alias("__possible"))


def kept_words(text: str | None, runs: list | None, window: int = 13) -> tuple[list[bytes], int]:
    """The words of a text outside the repeated runs, and how many it had."""
    words = (text or "").encode().split()
    if runs is None or not len(runs):
        return words, len(words)
    keep = np.ones(len(words), bool)
    for run in runs:
        keep[run["start"]:run["start"] + run["n"] + window - 1] = False
    return [words[i] for i in np.flatnonzero(keep).tolist()], len(words)


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 13) -> DataFrame:
    """The documents without the words that ``mark_repeats`` finds.

    A text that loses words is the rest of them, joined by spaces; others stay as they are.
    """
    @F.pandas_udf("string")
    def rest(texts: pd.Series, runs: pd.Series) -> pd.Series:
        return pd.Series([b" ".join(kept_words(t, r, window)[0]).decode() for t, r in zip(texts, runs, strict=True)])

    runs = cut_lineage(_runs_by_text(docs, id_column, text_column, window))
    sorted_out = _possibly_in(docs, runs, id_column)
    marked = _with_runs(sorted_out.where("__possible").drop("__possible"), runs, id_column, text_column)
    cut = marked.where("repeated_runs is not null").withColumn(text_column, rest(text_column, "repeated_runs"))
    untouched = sorted_out.where("not __possible").drop("__possible")
    return untouched.union(marked.where("repeated_runs is null").drop("repeated_runs")).union(cut.drop("repeated_runs"))
