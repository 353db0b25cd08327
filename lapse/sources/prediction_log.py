"""The lasting, append-only prediction log.

A log is a folder with ``entries/``, one Parquet folder for each batch, and ``ledger/``,
one small JSON file for each batch that counts. A batch is written aside first and then
entered in the ledger under the next free number; only one writer can take a number.
Readers follow the ledger, so they never see half a batch, and what a stopped run left
behind is ignored.

Each ledger line reserves the ids from ``first_id`` on for its batch. Ids therefore are
unique without a scan of earlier entries. A batch can carry a ``key`` that names its
inputs; a run repeated under the same key finds its line and adds nothing.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.session import join_path
from lapse.sources.registry import create_once, path_exists

LOG_COLUMNS = ("log_id", "scored_at", "features", "probability", "prediction")
ENTRY_SCHEMA = ("offset BIGINT, scored_at TIMESTAMP, features STRING, probability DOUBLE, prediction INT, model_version STRING, "
                "request_id BIGINT, batch_id STRING")
LEDGER_SCHEMA = "number BIGINT, key STRING, batch_id STRING, first_id BIGINT, next_id BIGINT"


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """One row for each batch of the log."""
    folder = join_path(path, "ledger")
    return spark.read.schema(LEDGER_SCHEMA).json(folder) if path_exists(spark, folder) else spark.createDataFrame([], LEDGER_SCHEMA)


def read_log(spark: SparkSession, path: str, batch_id: str | None = None) -> DataFrame:
    """All entries of the log, or those of one batch."""
    ledger = read_ledger(spark, path)
    if batch_id is not None:
        ledger = ledger.where(F.col("batch_id") == batch_id)
    folder = join_path(path, "entries")
    entries = spark.read.schema(ENTRY_SCHEMA).parquet(folder) if path_exists(spark, folder) else spark.createDataFrame([], ENTRY_SCHEMA)
    if batch_id is not None:
        entries = entries.where(F.col("batch_id") == batch_id)
    return entries.join(ledger.select("batch_id", "first_id"), "batch_id").select(
        (F.col("first_id") + F.col("offset")).alias("log_id"), "scored_at", "features", "probability", "prediction", "model_version", "request_id", "batch_id")


def _append(spark: SparkSession, entries: DataFrame, path: str, key: str | None) -> DataFrame:
    key = key or uuid.uuid4().hex
    written = None
    while True:
        lines = read_ledger(spark, path).select("number", "key", "batch_id", "next_id").collect()
        for line in lines:
            if line["key"] == key:
                return read_log(spark, path, line["batch_id"])
        if written is None:
            written = uuid.uuid4().hex
            folder = join_path(path, "entries", f"batch_id={written}")
            entries.write.parquet(folder)
            ids = (spark.read.parquet(folder).agg(F.max("offset")).first()[0] or 0) + 1
        number = max((line["number"] for line in lines), default=0) + 1
        first = max((line["next_id"] for line in lines), default=0)
        line = {"number": number, "key": key, "batch_id": written, "first_id": first, "next_id": first + ids}
        create_once(spark, join_path(path, "ledger", f"{number:012d}.json"), json.dumps(line))


def append_predictions(spark: SparkSession, scored: DataFrame, path: str, scored_at: dt.datetime | None = None,
                       key: str | None = None, model_version: str | None = None) -> DataFrame:
    """Append rows of (features, probability, prediction[, request_id]) under one UTC timestamp.

    Returns the appended rows as stored; if the log already has a batch with this ``key``,
    nothing is added and that batch is returned.
    """
    # An aware UTC instant is converted exactly, whatever the host or session time zone.
    when = scored_at or dt.datetime.now(dt.timezone.utc)
    if when.tzinfo is None:
        when = when.replace(tzinfo=dt.timezone.utc)
    request_id = F.col("request_id") if "request_id" in scored.columns else F.lit(None)
    return _append(spark, scored.select(
        F.monotonically_increasing_id().alias("offset"), F.lit(when).alias("scored_at"), F.col("features").cast("string").alias("features"),
        F.col("probability").cast("double").alias("probability"), F.col("prediction").cast("int").alias("prediction"),
        F.lit(model_version).cast("string").alias("model_version"), request_id.cast("bigint").alias("request_id")), path, key)


def adopt_log(spark: SparkSession, earlier: DataFrame, path: str) -> None:
    """Make an earlier log, with non-negative ``log_id`` values, the first batch of a new one; once done, do nothing."""
    if read_ledger(spark, path).isEmpty():
        _append(spark, earlier.select(F.col("log_id").alias("offset"), "scored_at", "features", "probability", "prediction", "model_version",
                                      F.lit(None).cast("bigint").alias("request_id")), path, "earlier log")
