"""The corpus operators applied to the tables of a data folder.

Each function takes the session and the folder, reads whole tables and returns
one row per document, page or query. Texts, files and spans that an operator
makes are reduced to digests here.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.llm import (alignment, bpe, exact_dedup, language, near_dedup, packing, sharding, substring_dedup, toxicity, url_rules,
                       vector_search, warc, whitening)
from lapse.session import join_path, new_run_path

URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]
OLD_SHARDS, NEW_SHARDS = 6, 8


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability of each toxicity category for every document, and whether it is toxic."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    chain = toxicity.train(docs, _table(spark, data_dir, "labels"))
    return toxicity.score(docs, chain).select(
        "doc_id", *[F.col(f"toxicity.{c}").alias(f"{c}_probability") for c in chain.categories], "toxic")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a network that saw none of the held-out quarter."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = _table(spark, data_dir, "documents")
    net = language.train(*language.training_passages(docs.where(~held_out)))
    return language.identify(docs, net).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def tokenized_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of every document's tokens, and the digest of the text decoded from them."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.tokenized(_table(spark, data_dir, "documents"), path).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def reshard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread a corpus that lies in six shards, by text, over eight of equal bytes, and list the new files' rows."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    text_hash = F.xxhash64(F.coalesce("text", F.lit("")))
    low = lambda h: h.bitwiseAND(F.lit((1 << sharding.GROUP_BITS) - 1))
    sized = docs.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"), text_hash.alias("h"),
                        F.pmod(text_hash, F.lit(OLD_SHARDS)).cast("int").alias("old_shard"), "text")
    order = F.shiftleft(low(F.shiftrightunsigned("h", 20)), sharding.GROUP_BITS).bitwiseOR(low(F.xxhash64("doc_id")))
    placed = sharding.reshard(sized, order, NEW_SHARDS).drop("h")
    files = sharding.rewrite_shards(placed, new_run_path(spark, "shards"))
    rows = files.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"), "shard")
    return sharding.number_slots(rows, "shard", "doc_id").select(
        "doc_id", "size", "text_crc32", "law", F.col("shard").cast("int").alias("shard"), "slot", F.lit(None).cast("int").alias("grown_shard"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have the same text; the latest of them stays."""
    return exact_dedup.exact_duplicates(_table(spark, data_dir, "documents"), keep="largest")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches, by inner product, of every hundredth vector."""
    return vector_search.top_k(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 75% of their five-word runs."""
    return near_dedup.near_duplicates(_table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in training sequences of four permitted lengths."""
    return packing.pack_documents(_table(spark, data_dir, "documents"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of each document once passages of 13 words or more that an earlier one has are removed."""
    marked = substring_dedup.mark_repeats(_table(spark, data_dir, "documents").select("doc_id", "text"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, digests = [], [], []
            for text, runs in zip(batch.column("text"), batch.column("repeated_runs"), strict=True):
                kept, n = substring_dedup.kept_words(text.as_py(), runs.as_py())
                total.append(n)
                removed.append(n - len(kept))
                digests.append(hashlib.sha256(b" ".join(kept)).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(digests, pa.string())],
                                             ["doc_id", "n_words", "n_removed", "kept_sha256"])

    return marked.mapInArrow(digest, "doc_id long, n_words long, n_removed long, kept_sha256 string")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path and the deciding rule of every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.apply_rules(_table(spark, data_dir, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict")


def aligned_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and of a piece tokenizer line up in every document, and how usual its links are."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    found = alignment.align(_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    return alignment.link_support(found)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first sixteen whitened coordinates of every embedding."""
    vectors = whitening.quantised(_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    return whitening.whiten(vectors, "vec_id", whitening.fit(vectors))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives and list the records that are read back from them."""
    pages, folder = _table(spark, data_dir, "pages"), new_run_path(spark, "archives")
    warc.write_archives(pages, folder)
    as_id = lambda c: F.col(c).try_cast(pages.schema["page_id"].dataType)
    return warc.read_archives(spark, folder).select(as_id("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", as_id("refers_to").alias("refers_to"))
