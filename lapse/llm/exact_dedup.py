"""Exact duplicates: group by a 128-bit content hash, then compare the texts inside groups."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapse.session import cut_lineage


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", keep: str = "smallest",
                     content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """Find for every document the one of its equals that stays.

    Texts are equal if their bytes are; null counts as empty. The row with the
    ``smallest`` (or ``largest``) id stays. Returns the id, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256``, one row per input row. Rows without id are dropped in
    favour of any row with one; if no equal row has an id, ``keep_id`` is null and all
    are kept. Rows that repeat an id and text count towards the size and are all kept.

    Only hashes and ids are shuffled for documents without a double. Texts travel
    only where a hash occurs more than once, already reduced to distinct texts in
    each task; so a text that fills a third of the rows costs one row per task.
    """
    best = {"smallest": F.min, "largest": F.max}[keep]
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), text.alias("text"), content_hash(text).alias("hash"))
    hashed = cut_lineage(rows.select("id", "hash", F.sha2("text", 256).alias("text_sha256")))
    groups = hashed.groupBy("hash").agg(F.count("*").alias("group_size"), best("id").alias("keep_id"))

    repeated = groups.where("group_size > 1").select("hash")
    texts = cut_lineage(rows.join(repeated, "hash", "left_semi").groupBy("hash", "text")
                        .agg(F.count("*").alias("group_size"), best("id").alias("keep_id")))
    collided = texts.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")

    clean = hashed.join(collided, "hash", "left_anti").join(groups, "hash").select("id", "keep_id", "group_size", "text_sha256")
    apart = (rows.join(collided, "hash", "left_semi").join(texts, ["hash", "text"])
             .select("id", "keep_id", "group_size", F.sha2("text", 256).alias("text_sha256")))
    return clean.union(apart).select(F.col("id").alias(id_column), "keep_id", "group_size",
                                     F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
