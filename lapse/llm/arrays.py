"""Sums of NumPy arrays over all tasks, and joins that no frequent key can slow down."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE = 1 << 12
HOT_KEYS = 1 << 12


def summed(rows: DataFrame, partial: Callable[[Iterator[pa.RecordBatch]], np.ndarray], shape: tuple[int, ...], dtype: type) -> np.ndarray:
    """Add up the arrays that ``partial`` makes of each task's batches.

    The arrays travel in pieces that are added by other tasks, so the caller's process
    receives one array, however many tasks there are. Without rows the sum is zero.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat = np.ascontiguousarray(partial(batches), dtype).ravel()
        used = [i for i in range(0, len(flat), PIECE) if flat[i:i + PIECE].any()]
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array([flat[i:i + PIECE].tobytes() for i in used], pa.binary())], ["start", "piece"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, piece in zip(batch.column("start").to_pylist(), batch.column("piece"), strict=True):
                values = np.frombuffer(piece.as_buffer(), dtype)
                sums[start] = sums[start] + values if start in sums else values.copy()
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array([v.tobytes() for v in sums.values()], pa.binary())], ["start", "piece"])

    schema = "start long, piece binary"
    total = np.zeros(int(np.prod(shape)), dtype)
    for start, piece in rows.mapInArrow(pieces, schema).repartition("start").mapInArrow(add, schema).collect():
        total[start:start + PIECE] = np.frombuffer(piece, dtype)
    return total.reshape(shape)


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """Left join of rows to one row per key, where ``size`` tells how many rows have that key.

    Fewer than HOT_KEYS keys can each own more than a HOT_KEYS-th of the ``total`` rows.
    These are broadcast, so their rows stay where they are; only the others are shuffled.
    """
    hot = F.col(size) > total / HOT_KEYS
    marked = rows.join(F.broadcast(groups.where(hot).select(key, F.struct("*").alias("hot_group"))), key, "left")
    columns = [c for c in groups.columns if c != key]
    near = marked.where("hot_group is not null").select(*rows.columns, *[F.col(f"hot_group.{c}").alias(c) for c in columns])
    far = marked.where("hot_group is null").select(*rows.columns).join(groups.where(~hot), key, "left").select(*rows.columns, *columns)
    return near.union(far)
