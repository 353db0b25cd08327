"""Request streams: scoring into the prediction log, and explanations.

Input is a folder of request files read with ``readStream``. Validation is
a stateless projection; redelivered requests are dropped by a
``dropDuplicates('request_id')`` whose state lives in the checkpoint, so a
copy is recognised however late it arrives and across restarts. No
watermark is set: late requests are never dropped, and the de-duplication
state keeps one entry per request id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lapse.operators import requests as RO
from lapse.operators.trees import TreeModel
from lapse.plans.requests import REJECT_COLUMNS
from lapse.session import join_path
from lapse.sources.tables import SCHEMAS

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large de-duplication state on local disk of each executor, not on the heap."""
    if not spark.conf.get(STATE_STORE, None) or spark.conf.get(STATE_STORE).endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_STORE, ROCKSDB)


def request_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["score_requests"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source_dir)


def _start(df: DataFrame, path: str, checkpoint: str, available_now: bool,
           processing_time: str | None) -> StreamingQuery:
    w = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "1 second")
    return w.start(path)


def start_request_scoring(spark: SparkSession, source_dir: str, model: TreeModel, out_dir: str,
                          max_files_per_trigger: int | None = None, available_now: bool = True,
                          processing_time: str | None = None) -> list[StreamingQuery]:
    """Start the scoring and quarantine streams; outputs go under ``out_dir``.

    ``out_dir/log`` holds one row per valid single request id; ``out_dir/quarantine``
    one row per rejected request id with its reason.
    """
    use_rocksdb_state(spark)
    validated = RO.validate_requests(spark, request_stream(spark, source_dir, max_files_per_trigger))
    singles = (validated.where(F.col("reject_reason").isNull() & (F.col("endpoint") == "single"))
               .dropDuplicates(["request_id"]))
    scored = RO.scored_for_log(singles, model).select(
        F.col("request_id").alias("log_id"), F.current_timestamp().alias("scored_at"),
        "request_id", "churn_probability", "churn_prediction", "features_json")
    rejects = (validated.where(F.col("reject_reason").isNotNull()).select(*REJECT_COLUMNS)
               .dropDuplicates(["request_id"]))
    return [
        _start(scored, join_path(out_dir, "log"), join_path(out_dir, "_checkpoints", "log"),
               available_now, processing_time),
        _start(rejects, join_path(out_dir, "quarantine"), join_path(out_dir, "_checkpoints", "quarantine"),
               available_now, processing_time),
    ]


def start_request_explaining(spark: SparkSession, source_dir: str, model: TreeModel, out_dir: str,
                             max_files_per_trigger: int | None = None, available_now: bool = True,
                             processing_time: str | None = None) -> list[StreamingQuery]:
    """Start the explain stream; ``out_dir/answers`` holds one row per valid explain request id."""
    use_rocksdb_state(spark)
    validated = RO.validate_requests(spark, request_stream(spark, source_dir, max_files_per_trigger))
    explains = (validated.where(F.col("reject_reason").isNull() & (F.col("endpoint") == "explain"))
                .dropDuplicates(["request_id"]))
    answers = RO.explain_valid(explains, model)
    return [_start(answers, join_path(out_dir, "answers"), join_path(out_dir, "_checkpoints", "answers"),
                   available_now, processing_time)]


def read_log(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(join_path(out_dir, "log")).select(
        "request_id", "churn_probability", "churn_prediction", "features_json")


def read_answers(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(join_path(out_dir, "answers"))


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(join_path(out_dir, "quarantine"))
