"""Best-fit packing of documents into training sequences of several permitted lengths."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CAPACITIES = (2048, 4096, 8192, 16384)
GROUP_PIECES = 50_000
"""About so many pieces are packed together; a group leaves at most a few sequences part empty."""


def sequence_cost(capacity: int) -> float:
    """Relative cost of training on one sequence: linear layers, attention, and a fixed share."""
    return 256 + capacity + capacity * capacity / 65536


def best_fit(lengths: Sequence[int], capacities: Sequence[int] = CAPACITIES) -> tuple[list[tuple[int, int]], list[int]]:
    """Place each length: (sequence, offset) for each, and the capacity of each sequence.

    Long pieces go first, each into the open sequence that it leaves least room in. If
    none has room, a sequence opens with the capacity that costs least for what is
    still to place: cost per unit where the rest can fill it, the whole cost otherwise.
    At the end each sequence shrinks to the least capacity that holds its contents.
    """
    capacities = sorted(capacities)
    rest, places = sum(lengths), [(0, 0)] * len(lengths)
    room: list[tuple[int, int]] = []  # (free, sequence), sorted
    used: list[int] = []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        n = lengths[i]
        at = bisect_left(room, (n, -1))
        if at < len(room):
            free, k = room.pop(at)
        else:
            free = min((c for c in capacities if c >= n), key=lambda c: (sequence_cost(c) / max(1, min(c, rest)), c))
            k = len(used)
            used.append(0)
        places[i] = (k, used[k])
        used[k] += n
        rest -= n
        insort(room, (free - n, k))
    return places, [next(c for c in capacities if c >= n) for n in used]


def pack_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   capacities: Sequence[int] = CAPACITIES, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Pack every document into sequences, measured in characters.

    A text longer than the largest capacity is cut into pieces of that length and a
    rest. Returns one row per piece: the id, ``piece`` (from 0), ``start`` and ``length``
    in the text, ``sequence_id``, ``capacity`` and ``offset`` in the sequence. Null and
    empty texts are one piece of length 0; rows without id or with a repeated id are
    packed like others. Every character is in exactly one piece.

    Pieces are dealt at random to groups of bounded size, which are packed apart from
    each other; only ids and lengths are shuffled.
    """
    largest = max(capacities)
    length = F.coalesce(F.length(text_column), F.lit(0))
    pieces = docs.select(F.col(id_column).alias("id"), length.alias("total")).select(
        "id", "total", F.posexplode(F.sequence(F.lit(0), F.greatest(F.col("total") - 1, F.lit(0)), F.lit(largest))).alias("piece", "start")
    ).select("id", "piece", "start", F.least(F.col("total") - F.col("start"), F.lit(largest)).alias("length"))
    total = docs.select(F.sum(F.greatest(F.ceil(length / largest), F.lit(1)))).first()[0] or 0
    groups = total // group_pieces + 1
    id_type = pieces.schema["id"].dataType.simpleString()

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "id", "piece"], ascending=[False, True, True], ignore_index=True)
        places, sizes = best_fit(group["length"].tolist(), capacities)
        first = int(group["grp"].iloc[0]) << 32
        return group.assign(sequence_id=[first + k for k, _ in places], capacity=[sizes[k] for k, _ in places],
                            offset=[o for _, o in places]).drop(columns="grp")

    packed = pieces.withColumn("grp", F.pmod(F.xxhash64("id", "piece"), F.lit(groups))).groupBy("grp").applyInPandas(
        place, f"id {id_type}, piece int, start int, length int, sequence_id long, capacity int, offset int")
    return packed.withColumnRenamed("id", id_column)
