"""Incremental refresh of the stored feature table.

Raw rows arrive in numbered increments. Applying an increment:

1. stores its rows in the raw store as partition ``increment=<n>`` of each
   table (re-applying replaces the partition, so it never adds copies);
2. collects the subscribers it touches;
3. recomputes the feature rows of exactly those subscribers from all raw
   rows stored so far (each raw table is semi-joined with the touched ids,
   so untouched subscribers are never read past the scan);
4. writes a new table version: the previous version without the touched
   subscribers, plus their recomputed rows (labelled ones only), and then
   points the table at it.

A stopped run is redone by applying the same increment again; the result
does not depend on how often an increment was applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.plans.features import assemble_features, check_unique_keys
from lapse.session import cut_lineage, join_path
from lapse.sources.feature_store import FEATURE_SCHEMA
from lapse.sources.registry import path_exists
from lapse.sources.tables import RAW_TABLES, SCHEMAS

INCREMENT = "increment"


def _raw(spark: SparkSession, store: str, table: str) -> DataFrame:
    path = join_path(store, "raw", table)
    if not path_exists(spark, path):
        return spark.createDataFrame([], SCHEMAS[table])
    return spark.read.parquet(path).select(*[f.name for f in SCHEMAS[table].fields])


def current_version(spark: SparkSession, store: str) -> int | None:
    ptr = join_path(store, "features", "_current")
    if not path_exists(spark, ptr):
        return None
    return int(spark.read.json(ptr).first()["version"])


def read_current(spark: SparkSession, store: str) -> DataFrame:
    v = current_version(spark, store)
    if v is None:
        return spark.createDataFrame([], FEATURE_SCHEMA)
    return spark.read.parquet(join_path(store, "features", f"v={v}"))


def _version(spark: SparkSession, store: str, v: int) -> DataFrame:
    path = join_path(store, "features", f"v={v}")
    if v < 0 or not path_exists(spark, path):
        return spark.createDataFrame([], FEATURE_SCHEMA)
    return spark.read.parquet(path)


def apply_increment(spark: SparkSession, store: str, number: int, tables: dict[str, DataFrame]) -> DataFrame:
    """Merge increment ``number`` (0, 1, 2, ...) into the stored feature table; return the table."""
    current = current_version(spark, store)
    expected = 0 if current is None else current + 1
    if number > expected:
        raise ValueError(f"increment {number} applied before increment {expected}")
    for name in RAW_TABLES:
        (tables[name].withColumn(INCREMENT, F.lit(int(number)))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(INCREMENT).parquet(join_path(store, "raw", name)))
    if current is not None and number < current:
        # Already merged, and later versions build on it: nothing changes.
        return read_current(spark, store)
    touched = None
    for name in RAW_TABLES:
        ids = tables[name].select("msno").where(F.col("msno").isNotNull())
        touched = ids if touched is None else touched.unionByName(ids)
    touched = cut_lineage(touched.distinct())     # several joins read it; the tables are gone through once
    raw = {n: _raw(spark, store, n).join(touched, "msno", "left_semi") for n in RAW_TABLES}
    check_unique_keys(raw["churn_labels"], raw["members"])
    fresh = assemble_features(raw["churn_labels"], raw["members"], raw["transactions"], raw["user_logs"])
    merged = _version(spark, store, number - 1).join(touched, "msno", "left_anti").unionByName(fresh)
    target = join_path(store, "features", f"v={number}")
    merged.write.mode("overwrite").parquet(target)
    spark.createDataFrame([(int(number),)], "version INT").coalesce(1).write.mode("overwrite") \
        .json(join_path(store, "features", "_current"))
    return spark.read.parquet(target)
