"""Data-quality and coverage audits of the raw tables and the feature table.

Every audit is a handful of aggregations; per-subscriber questions are
answered by aggregating each source to one row per subscriber first and only
then joining with the labels, so a hot subscriber is combined map-side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.functions.dates import CUTOFF_DATE, LOG_START_DATE, compact_date
from lapse.operators import members as M
from lapse.operators import transactions as TX
from lapse.operators import usage as U
from lapse.plans.features import stored_full_features
from lapse.sources.tables import RAW_TABLES, read_table, table_path

DATE_COLUMNS = (("members", "registration_init_time"), ("transactions", "transaction_date"),
                ("transactions", "membership_expire_date"), ("user_logs", "date"))


def _union(dfs):
    return reduce(lambda a, b: a.unionByName(b), dfs)


def raw_table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and stored-column counts of the four raw tables and the full feature table."""
    parts = []
    for name in RAW_TABLES:
        raw = spark.read.parquet(table_path(data_dir, name))
        parts.append(raw.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count",
            F.lit(len(raw.columns)).cast("int").alias("column_count")))
    feats = stored_full_features(spark, data_dir)
    parts.append(feats.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("features").alias("table_name"), "row_count",
        F.lit(len(feats.columns)).cast("int").alias("column_count")))
    return _union(parts)


def raw_date_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, invalid and valid-range statistics of each raw yyyyMMdd column."""
    parts = []
    for table, column in DATE_COLUMNS:
        df = read_table(spark, data_dir, table)
        raw, parsed = F.col(column), compact_date(column)
        parts.append(df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(raw.isNull()).alias("null_count"),
            F.count_if(raw.isNotNull() & parsed.isNull()).alias("invalid_count"),
            F.min(parsed).alias("min_date"),
            F.max(parsed).alias("max_date"),
        ).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                 "rows", "null_count", "invalid_count", "min_date", "max_date"))
    return _union(parts)


def duplicate_member_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers with more than one profile row, and whether they are labelled."""
    return M.duplicate_member_keys(read_table(spark, data_dir, "members"),
                                   read_table(spark, data_dir, "churn_labels"))


def label_coverage(spark: SparkSession, data_dir: str,
                   log_start: str = LOG_START_DATE) -> DataFrame:
    """Labelled subscribers with and without rows in each source."""
    labels = read_table(spark, data_dir, "churn_labels").select("msno", "is_churn")
    members = read_table(spark, data_dir, "members").groupBy("msno").agg(F.lit(True).alias("has_members"))
    kept = (TX.dedup_transactions(TX.valid_transactions(read_table(spark, data_dir, "transactions")))
            .groupBy("msno").agg(F.lit(True).alias("has_transactions")))
    logs = (U.usage_window_capped(read_table(spark, data_dir, "user_logs"), log_start)
            .groupBy("msno").agg(F.lit(True).alias("has_user_logs")))
    flags = (labels.join(members, "msno", "left").join(kept, "msno", "left")
             .join(logs, "msno", "left"))
    aggs = [F.count(F.lit(1)).alias("labelled")]
    for src in ("members", "transactions", "user_logs"):
        has = F.col(f"has_{src}").isNotNull()
        aggs += [F.count_if(has).alias(f"{src}__covered"),
                 F.count_if(~has & (F.col("is_churn") == 1)).alias(f"{src}__missing_churners")]
    wide = flags.agg(*aggs)
    return _union([wide.select(
        F.lit(src).alias("source"), "labelled",
        F.col(f"{src}__covered").alias("covered"),
        (F.col("labelled") - F.col(f"{src}__covered")).alias("missing"),
        F.col(f"{src}__missing_churners").alias("missing_churners"))
        for src in ("members", "transactions", "user_logs")])


def post_cutoff_activity(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF_DATE,
                         log_start: str = LOG_START_DATE) -> DataFrame:
    """How many used payment and log rows of labelled subscribers are dated after the cutoff."""
    labels = read_table(spark, data_dir, "churn_labels").select("msno").distinct()
    cut = F.lit(cutoff).cast("date")
    kept = TX.dedup_transactions(TX.valid_transactions(read_table(spark, data_dir, "transactions")))
    trans = kept.groupBy("msno").agg(
        F.count(F.lit(1)).alias("used"), F.count_if(F.col("transaction_date") > cut).alias("after"))
    logs = U.usage_window_capped(read_table(spark, data_dir, "user_logs"), log_start)
    logs = logs.groupBy("msno").agg(
        F.count(F.lit(1)).alias("used"), F.count_if(F.col("date") > cut).alias("after"))
    parts = []
    for name, per_sub in (("transactions", trans), ("user_logs", logs)):
        parts.append(per_sub.join(labels, "msno", "inner").agg(
            F.coalesce(F.sum("used"), F.lit(0)).cast("bigint").alias("used_rows"),
            F.coalesce(F.sum("after"), F.lit(0)).cast("bigint").alias("after_cutoff_rows"),
            F.count_if(F.col("after") > 0).alias("subscribers_affected"),
        ).select(F.lit(name).alias("source"), "used_rows", "after_cutoff_rows",
                 "subscribers_affected"))
    return _union(parts)


def churn_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed churn rate by age group and registration channel."""
    feats = stored_full_features(spark, data_dir)
    return (feats.groupBy(F.coalesce(F.col("age_group"), F.lit(M.UNKNOWN)).alias("age_group"),
                          "registered_via")
            .agg(F.count(F.lit(1)).alias("subscribers"),
                 F.sum("is_churn").cast("bigint").alias("churners"))
            .withColumn("churn_rate", F.col("churners") / F.col("subscribers")))




def tenure_band(tenure_days: Column, registered: Column) -> Column:
    """Membership-tenure band at the cutoff; bands in days: <365, <730, <1826, more."""
    return (F.when(registered.isNull(), F.lit("no_registration"))
            .when(tenure_days < 0, F.lit("registered_after_cutoff"))
            .when(tenure_days < 365, F.lit("under_1y"))
            .when(tenure_days < 730, F.lit("1y_to_2y"))
            .when(tenure_days < 1826, F.lit("2y_to_5y"))
            .otherwise(F.lit("5y_plus")))


def _rates(grouped):
    return (grouped.agg(F.count(F.lit(1)).alias("subscribers"),
                        F.sum("is_churn").cast("bigint").alias("churners"))
            .withColumn("churn_rate", F.col("churners") / F.col("subscribers")))


def churn_rate_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed churn rate by membership-tenure band at the cutoff."""
    feats = stored_full_features(spark, data_dir)
    band = tenure_band(F.col("tenure_days"), F.col("registration_init_time"))
    return _rates(feats.groupBy(band.alias("tenure_band")))


def churn_rate_by_payment_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed churn rate by latest payment state: any kept payment, auto-renew, cancel."""
    feats = stored_full_features(spark, data_dir)
    return _rates(feats.groupBy((F.col("trans_count") > 0).alias("has_payments"),
                                "last_is_auto_renew", "last_is_cancel"))
