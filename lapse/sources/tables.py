"""Declared schemas of the raw tables and readers that enforce them.

Every job reads its inputs through :func:`read_table`, which selects the
declared columns by name and casts them, so a Parquet or CSV file with extra
columns or wider integer types still yields the same typed DataFrame, and
Catalyst prunes every column a job does not use straight at the scan. Only
profiles keep undeclared columns, if numeric: they become model features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapse.session import join_path
from lapse.sources.feature_store import FEATURE_COLUMNS

SCHEMAS: dict[str, T.StructType] = {
    "churn_labels": T.StructType([
        T.StructField("msno", T.StringType()),
        T.StructField("is_churn", T.IntegerType()),
    ]),
    "members": T.StructType([
        T.StructField("msno", T.StringType()),
        T.StructField("city", T.IntegerType()),
        T.StructField("bd", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("registered_via", T.IntegerType()),
        T.StructField("registration_init_time", T.IntegerType()),
    ]),
    "transactions": T.StructType([
        T.StructField("msno", T.StringType()),
        T.StructField("payment_method_id", T.IntegerType()),
        T.StructField("payment_plan_days", T.IntegerType()),
        T.StructField("plan_list_price", T.IntegerType()),
        T.StructField("actual_amount_paid", T.IntegerType()),
        T.StructField("is_auto_renew", T.IntegerType()),
        T.StructField("transaction_date", T.IntegerType()),
        T.StructField("membership_expire_date", T.IntegerType()),
        T.StructField("is_cancel", T.IntegerType()),
        T.StructField("line_no", T.LongType()),
    ]),
    "user_logs": T.StructType([
        T.StructField("msno", T.StringType()),
        T.StructField("date", T.IntegerType()),
        T.StructField("num_25", T.LongType()),
        T.StructField("num_50", T.LongType()),
        T.StructField("num_75", T.LongType()),
        T.StructField("num_985", T.LongType()),
        T.StructField("num_100", T.LongType()),
        T.StructField("num_unq", T.LongType()),
        T.StructField("total_secs", T.DoubleType()),
    ]),
    "score_requests": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("body", T.StringType()),
    ]),
    "prediction_log": T.StructType([
        T.StructField("log_id", T.LongType()),
        T.StructField("scored_at", T.TimestampType()),
        T.StructField("features", T.StringType()),
        T.StructField("probability", T.DoubleType()),
        T.StructField("prediction", T.IntegerType()),
        T.StructField("model_version", T.StringType()),
    ]),
    "model_trees": T.StructType([
        T.StructField("tree_id", T.IntegerType()),
        T.StructField("node_id", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("left_child", T.IntegerType()),
        T.StructField("right_child", T.IntegerType()),
        T.StructField("leaf_value", T.DoubleType()),
        T.StructField("cover", T.DoubleType()),
    ]),
    "model_features": T.StructType([
        T.StructField("feature_index", T.IntegerType()),
        T.StructField("feature", T.StringType()),
    ]),
}

RAW_TABLES = ("churn_labels", "members", "transactions", "user_logs")


def table_path(data_dir: str, name: str) -> str:
    return join_path(data_dir, f"{name}.parquet")


def further_columns(df: DataFrame, name: str) -> list[str]:
    """Undeclared columns of the profiles, except those named like a column of the feature table."""
    if name != "members":
        return []
    return [c for c in df.columns if c not in SCHEMAS[name].names and c not in FEATURE_COLUMNS]


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of ``name`` by name, cast to declared types, and further numeric profile columns."""
    further = [c for c in further_columns(df, name) if isinstance(df.schema[c].dataType, T.NumericType)]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields], *further)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return conform(spark.read.parquet(table_path(data_dir, name)), name)


def file_position(raw: DataFrame) -> DataFrame:
    """Add ``line_no``, which orders rows as in the files they were scanned from, files by name.

    A file may be split between tasks anywhere. Within a split the generated ids rise with
    the lines, so file, start of the split and id together restore the order. Must be
    applied to the scan itself.
    """
    names = sorted(raw.inputFiles())
    files = raw.sparkSession.createDataFrame([(n, i) for i, n in enumerate(names)], "_file string, _number int")
    placed = raw.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_start"), F.monotonically_increasing_id().alias("_row"))
    return placed.join(F.broadcast(files), "_file", "left").withColumn("line_no", F.struct("_number", "_start", "_row")).drop("_file", "_number", "_start", "_row")


def _numeric_columns(raw: DataFrame, columns: list[str]) -> dict[str, str]:
    """Type of each text column that holds nothing but numbers; one scan for all of them."""
    if not columns:
        return {}
    fits = lambda c, t: F.coalesce(F.bool_and(F.col(c).isNull() | F.col(c).try_cast(t).isNotNull()) & (F.count(c) > 0), F.lit(False))
    found = raw.agg(*[F.struct(fits(c, "bigint").alias("bigint"), fits(c, "double").alias("double")).alias(str(i)) for i, c in enumerate(columns)]).first()
    return {c: "bigint" if fit["bigint"] else "double" for c, fit in zip(columns, found, strict=True) if fit["double"]}


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a headered CSV export of a raw table with its declared schema.

    Columns are matched by header name, never by position, and values that do
    not parse become NULL instead of failing the scan. The CSV reader splits
    large files across tasks, so the listening log needs no hand-made chunking.
    Payments without line numbers get their position in the files instead.
    """
    raw = spark.read.option("header", True).option("escape", '"').option("enforceSchema", False).csv(path)
    types = {f.name: f.dataType.simpleString() for f in SCHEMAS[name].fields} | _numeric_columns(raw, further_columns(raw, name))
    placed = "line_no" in types and "line_no" not in raw.columns
    rows = file_position(raw) if placed else raw
    return rows.select(*[F.col(c) if placed and c == "line_no" else F.col(c).try_cast(t).alias(c) for c, t in types.items()])


def read_raw_tables(spark: SparkSession, data_dir: str,
                    names=RAW_TABLES) -> dict[str, DataFrame]:
    return {n: read_table(spark, data_dir, n) for n in names}
