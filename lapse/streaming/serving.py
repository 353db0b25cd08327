"""Request scoring that follows the serving model as new models are published.

Models are published into a serving folder as numbered versions; a version
counts once its marker is written, so a half-copied model is never served.
The stream de-duplicates requests in the state store like the plain scoring
stream; ``foreachBatch`` then scores each micro-batch with the newest
published version (loaded once per version) and writes the rows, tagged
with that version, as the epoch's changelog partition. A new model
therefore takes over at the next micro-batch without stopping the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lapse.operators import requests as RO
from lapse.operators.trees import TreeModel
from lapse.session import join_path
from lapse.sources import model_store as MS
from lapse.sources.registry import path_exists
from lapse.streaming import changelog
from lapse.streaming.requests import request_stream, use_rocksdb_state

MARKER = "_published"
LOG_COLUMNS = ["request_id", "churn_probability", "churn_prediction", "features_json", "model_version"]


def publish_model(spark: SparkSession, serving_dir: str, model: TreeModel, kinds: dict[str, str],
                  version: int) -> str:
    """Copy a model into the serving folder as ``version`` and mark it published."""
    path = join_path(serving_dir, f"v{version:08d}")
    MS.save_model(spark, model, path, kinds)
    spark.createDataFrame([(int(version),)], "version INT").coalesce(1).write.mode("overwrite") \
        .json(join_path(path, MARKER))
    return path


def latest_published(spark: SparkSession, serving_dir: str) -> tuple[int, str] | None:
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(serving_dir)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    names = sorted((s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory()), reverse=True)
    for name in names:
        path = join_path(serving_dir, name)
        if name.startswith("v") and path_exists(spark, join_path(path, MARKER, "_SUCCESS")):
            return int(name[1:]), path
    return None


def start_scoring_with_reload(spark: SparkSession, source_dir: str, serving_dir: str, out_dir: str,
                              max_files_per_trigger: int | None = None, available_now: bool = True,
                              processing_time: str | None = None) -> StreamingQuery:
    use_rocksdb_state(spark)
    validated = RO.validate_requests(spark, request_stream(spark, source_dir, max_files_per_trigger))
    singles = (validated.where(F.col("reject_reason").isNull() & (F.col("endpoint") == "single"))
               .select("request_id", "features").dropDuplicates(["request_id"]))
    loaded: dict[str, TreeModel] = {}
    log_path = join_path(out_dir, "log")

    def score_batch(batch: DataFrame, epoch_id: int) -> None:
        found = latest_published(spark, serving_dir)
        if found is None:
            raise RuntimeError(f"no model published in {serving_dir}")
        version, path = found
        if path not in loaded:
            loaded[path] = MS.load_saved_model(spark, path)
        scored = RO.scored_for_log(batch, loaded[path]).withColumn("model_version", F.lit(version))
        changelog.write_epoch(scored.select(*LOG_COLUMNS), epoch_id, log_path)

    w = (singles.writeStream.outputMode("append")
         .option("checkpointLocation", join_path(out_dir, "_checkpoints", "log"))
         .foreachBatch(score_batch))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "1 second")
    return w.start()


def read_log(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(join_path(out_dir, "log")).select(*LOG_COLUMNS)
