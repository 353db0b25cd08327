"""Jobs over the lasting prediction log: adding to it, and watching scores over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.functions import requests as RQ
from lapse.operators import requests as RO
from lapse.operators import trees as TR
from lapse.plans.scoring import scored_features, stored_model
from lapse.session import join_path, new_run_path, work_path
from lapse.sources import prediction_log as PL
from lapse.sources.registry import input_key
from lapse.sources.tables import RAW_TABLES, read_table

SCORED_TABLES = (*RAW_TABLES, "score_requests", "model_trees", "model_features")
HISTORY_COLUMNS = ("log_id", "scored_at", "features", "probability", "prediction", "model_version")


def add_to_history(spark: SparkSession, data_dir: str, path: str) -> None:
    """Score the feature table and the valid single requests, and log both unless the log has them.

    The key of each batch covers the input files, so a run that is repeated after a stop
    adds only what is missing.
    """
    model = stored_model(spark, data_dir)
    version = TR.model_version(model)
    key = input_key(spark, data_dir, {"model": version}, SCORED_TABLES)
    batch = scored_features(spark, data_dir, extra=()).select(
        F.lit(None).cast("string").alias("features"), F.col("churn_probability").alias("probability"), F.col("churn_prediction").alias("prediction"))
    PL.append_predictions(spark, batch, path, key=f"batch {key}", model_version=version)
    valid = RO.valid_unique(RO.validate_requests(spark, read_table(spark, data_dir, "score_requests")), "single")
    answered = RO.scored_for_log(valid, model).select(
        "request_id", F.col("features_json").alias("features"), F.col("churn_probability").alias("probability"), F.col("churn_prediction").alias("prediction"))
    PL.append_predictions(spark, answered, path, key=f"requests {key}", model_version=version)


def append_to_prediction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole log after a new batch and newly answered requests were added to everything logged before.

    The additions run twice, as after a stop; the second run finds them in the log.
    """
    path = join_path(work_path(spark, "prediction-history"), input_key(spark, data_dir, {}, ("prediction_log",)))
    PL.adopt_log(spark, read_table(spark, data_dir, "prediction_log"), path)
    for _ in range(2):
        add_to_history(spark, data_dir, path)
    return PL.read_log(spark, path).select(*HISTORY_COLUMNS)


def prediction_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and model version: predictions, their mean probability and the share predicted to churn."""
    log = read_table(spark, data_dir, "prediction_log")
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros("scored_at") / 86_400_000_000).cast("int"))
    return log.groupBy(day.alias("log_date"), "model_version").agg(
        F.count("*").alias("predictions"), F.avg("probability").alias("mean_probability"),
        F.avg(F.when(F.col("prediction") == 1, 1.0).otherwise(0.0)).alias("predicted_churn_share"))


def replay(spark: SparkSession, log: DataFrame, model: TR.TreeModel, path: str) -> DataFrame:
    """Per model version of the log: what ``model`` says about the requests logged under it.

    Rows without features, such as batch rows, are left out. Each text is read once, into a table
    under ``path``; rows whose features are not a JSON object of valid values go to its ``quarantine``.
    """
    RQ.allow_duplicate_keys(spark)
    read = log.where("features is not null").withColumn("text", F.col("features")).withColumn("features", RQ.features_from_json(F.col("text")))
    read.write.parquet(join_path(path, "read"))
    stored = spark.read.parquet(join_path(path, "read"))
    stored.where("features is null").drop("features").withColumnRenamed("text", "features").write.parquet(join_path(path, "quarantine"))
    scored = RO.score_valid(stored.where("features is not null"), model, keep=("model_version", "probability", "prediction"))
    return scored.groupBy("model_version").agg(
        F.count("*").alias("requests"), F.avg("probability").alias("mean_logged_probability"),
        F.avg("churn_probability").alias("mean_replayed_probability"),
        F.count_if(F.expr("prediction = 0 and churn_prediction = 1")).alias("turned_to_churn"),
        F.count_if(F.expr("prediction = 1 and churn_prediction = 0")).alias("turned_to_stay"))


def replay_logged_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all logged requests again with the stored model, to see which decisions it would change."""
    return replay(spark, read_table(spark, data_dir, "prediction_log"), stored_model(spark, data_dir), new_run_path(spark, "replay"))
