"""Running listening totals per subscriber from the log read as a stream.

A streaming ``groupBy('msno')`` keeps the sums in the state store; rows are
never dropped for lateness (no watermark), so a row dated weeks earlier
still counts. Each micro-batch emits the new totals of the subscribers it
touched, and ``foreachBatch`` writes them as that epoch's changelog
partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lapse.functions.dates import LOG_START_DATE, RECENT_START_DATE
from lapse.operators import usage as U
from lapse.session import join_path
from lapse.sources.tables import SCHEMAS
from lapse.streaming import changelog
from lapse.streaming.requests import use_rocksdb_state

TOTAL_COLUMNS = ["msno", "num_25_sum", "num_50_sum", "num_75_sum", "num_985_sum", "num_100_sum",
                 "num_unq_sum", "total_secs_sum", "recent_total_secs"]


def start_usage_totals(spark: SparkSession, source_dir: str, out_dir: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True,
                       processing_time: str | None = None, log_start: str = LOG_START_DATE,
                       recent_start: str = RECENT_START_DATE) -> StreamingQuery:
    use_rocksdb_state(spark)
    reader = spark.readStream.schema(SCHEMAS["user_logs"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    logs = reader.parquet(source_dir)
    totals = U.usage_totals_with_recent(U.usage_window_capped(logs, log_start), recent_start)
    w = (totals.writeStream.outputMode("update")
         .option("checkpointLocation", join_path(out_dir, "_checkpoints", "totals"))
         .foreachBatch(changelog.foreach_epoch(join_path(out_dir, "totals"))))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "1 second")
    return w.start()


def read_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    return changelog.latest(spark, join_path(out_dir, "totals"), "msno", TOTAL_COLUMNS)
