"""An append-only changelog of per-key rows, one partition per micro-batch epoch.

Writing an epoch replaces only that epoch's partition, so a micro-batch
that is re-run after a failure writes the same rows again instead of adding
copies. The current state of each key is its row from the latest epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EPOCH = "epoch"


def write_epoch(batch: DataFrame, epoch_id: int, path: str) -> None:
    (batch.withColumn(EPOCH, F.lit(int(epoch_id)).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(EPOCH).parquet(path))


def latest(spark: SparkSession, path: str, key: str, columns: list[str]) -> DataFrame:
    """The row of each key from its latest epoch; a map-side-combined aggregation."""
    log = spark.read.parquet(path)
    value_cols = [c for c in columns if c != key]
    agg = log.groupBy(key).agg(F.max(F.struct(F.col(EPOCH), *[F.col(c) for c in value_cols])).alias("r"))
    return agg.select(*[F.col(key) if c == key else F.col(f"r.{c}").alias(c) for c in columns])


def foreach_epoch(path: str):
    def sink(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch, epoch_id, path)
    return sink
