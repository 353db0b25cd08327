"""The stored feature table: one Parquet dataset, ``msno`` as an ordinary column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEATURE_SCHEMA = T.StructType([
    T.StructField("msno", T.StringType()),
    T.StructField("is_churn", T.IntegerType()),
    T.StructField("city", T.IntegerType()),
    T.StructField("bd", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("registered_via", T.IntegerType()),
    T.StructField("registration_init_time", T.DateType()),
    T.StructField("tenure_days", T.IntegerType()),
    T.StructField("age_group", T.StringType()),
    T.StructField("last_is_auto_renew", T.IntegerType()),
    T.StructField("last_is_cancel", T.IntegerType()),
    T.StructField("last_payment_plan_days", T.IntegerType()),
    T.StructField("last_actual_amount_paid", T.IntegerType()),
    T.StructField("last_has_discount", T.IntegerType()),
    T.StructField("cancel_count", T.LongType()),
    T.StructField("avg_auto_renew_rate", T.DoubleType()),
    T.StructField("avg_paid", T.DoubleType()),
    T.StructField("total_paid", T.LongType()),
    T.StructField("trans_count", T.LongType()),
    T.StructField("trans_tenure_days", T.IntegerType()),
    T.StructField("num_25_sum", T.LongType()),
    T.StructField("num_50_sum", T.LongType()),
    T.StructField("num_75_sum", T.LongType()),
    T.StructField("num_985_sum", T.LongType()),
    T.StructField("num_100_sum", T.LongType()),
    T.StructField("num_unq_sum", T.LongType()),
    T.StructField("total_secs_sum", T.DoubleType()),
    T.StructField("recent_total_secs", T.DoubleType()),
    T.StructField("recent_secs_ratio", T.DoubleType()),
])

FEATURE_COLUMNS = tuple(f.name for f in FEATURE_SCHEMA.fields)
USAGE_COLUMNS = FEATURE_COLUMNS[20:]


def write_feature_table(df: DataFrame, path: str) -> None:
    """Overwrite the Parquet feature table at ``path``."""
    df.write.mode("overwrite").parquet(path)


def read_feature_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored feature table; a missing path raises instead of returning nothing."""
    return spark.read.parquet(path)
