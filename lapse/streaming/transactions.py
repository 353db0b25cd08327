"""Per-subscriber payment state kept up to date as payment rows stream in.

Each micro-batch first logs its kept payments, the valid row with the highest
``line_no`` of each subscriber and day. A later-arriving row thus replaces its day's
kept row only if its ``line_no`` is higher, and may become the latest payment. Then the
latest state and history rollup of the touched subscribers are recomputed from all
their kept days and written as that epoch's changelog partition.

Both steps are joins and aggregations of whole batches, so their cost follows the
number of payments, without a Python call for each subscriber. A batch that is
run again after a failure replaces its own partitions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lapse.functions.dates import CUTOFF_DATE
from lapse.operators import transactions as TX
from lapse.session import join_path
from lapse.sources.tables import SCHEMAS
from lapse.streaming import changelog

DAYS_SCHEMA = ("msno STRING, transaction_date DATE, line_no BIGINT, payment_plan_days INT, plan_list_price INT, "
               "actual_amount_paid INT, is_auto_renew INT, is_cancel INT, epoch BIGINT")
OUTPUT_COLUMNS = ["msno", "last_is_auto_renew", "last_is_cancel", "last_payment_plan_days", "last_actual_amount_paid",
                  "last_has_discount", "cancel_count", "avg_auto_renew_rate", "avg_paid", "total_paid", "trans_count",
                  "trans_tenure_days"]


def _upsert(out_dir: str, cutoff: str) -> Callable[[DataFrame, int], None]:
    days = join_path(out_dir, "days")

    def sink(batch: DataFrame, epoch_id: int) -> None:
        changelog.write_epoch(TX.dedup_transactions(batch, carry=TX.FEATURE_FIELDS), epoch_id, days)
        log = batch.sparkSession.read.schema(DAYS_SCHEMA).parquet(days)
        touched = log.where(F.col(changelog.EPOCH) == epoch_id).select(F.col("msno").alias("touched")).distinct()
        known = log.join(touched, F.col("msno").eqNullSafe(F.col("touched")), "left_semi")
        state = TX.kept_features(TX.dedup_transactions(known, carry=TX.FEATURE_FIELDS), cutoff)
        changelog.write_epoch(state.select(OUTPUT_COLUMNS), epoch_id, join_path(out_dir, "state"))
    return sink


def start_transaction_state(spark: SparkSession, source_dir: str, out_dir: str,
                            max_files_per_trigger: int | None = None, available_now: bool = True,
                            processing_time: str | None = None, cutoff: str = CUTOFF_DATE) -> StreamingQuery:
    reader = spark.readStream.schema(SCHEMAS["transactions"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    valid = TX.valid_transactions(reader.parquet(source_dir))
    w = (valid.writeStream
         .option("checkpointLocation", join_path(out_dir, "_checkpoints", "state"))
         .foreachBatch(_upsert(out_dir, cutoff)))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "1 second")
    return w.start()


def read_state(spark: SparkSession, out_dir: str) -> DataFrame:
    return changelog.latest(spark, join_path(out_dir, "state"), "msno", OUTPUT_COLUMNS)
