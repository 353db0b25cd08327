"""Jobs over the raw scoring-request table and the stored model.

Requests are validated in bulk; rejected rows go to a quarantine table with
their reason, valid single requests are scored and appended to the
prediction log once per request id, and explain requests get their top
feature impacts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.operators import requests as RO
from lapse.operators import trees as TR
from lapse.operators.drift import feature_drift
from lapse.plans.features import stored_full_features
from lapse.plans.scoring import stored_model
from lapse.session import join_path, new_run_path, work_path
from lapse.sources.prediction_log import append_predictions
from lapse.sources.tables import read_table

REJECT_COLUMNS = ("request_id", "received_at", "endpoint", "reject_reason")


def quarantine_rejects(validated: DataFrame, path: str) -> None:
    """Append rejected rows, with their reason, to the quarantine table."""
    (validated.where(F.col("reject_reason").isNotNull()).select(*REJECT_COLUMNS)
     .write.mode("append").parquet(path))


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request row with its typed feature map, or its first reject reason.

    The validated rows are written once; rejects are quarantined from that
    copy, so the JSON is parsed a single time.
    """
    run = new_run_path(spark, "requests")
    validated = RO.validate_requests(spark, read_table(spark, data_dir, "score_requests"))
    validated.write.parquet(join_path(run, "validated"))
    stored = spark.read.parquet(join_path(run, "validated"))
    quarantine_rejects(stored, join_path(run, "quarantine"))
    return stored


def _valid(spark, data_dir, endpoint):
    validated = RO.validate_requests(spark, read_table(spark, data_dir, "score_requests"))
    return RO.valid_unique(validated, endpoint)


def align_request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid request's sparse map laid onto the model's ordered feature list."""
    names = TR.load_feature_list(read_table(spark, data_dir, "model_features"))
    return RO.align_features(_valid(spark, data_dir, None), names)


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the values in valid requests differ from the feature table, for each model feature."""
    names = TR.load_feature_list(read_table(spark, data_dir, "model_features"))
    return feature_drift(_valid(spark, data_dir, None), stored_full_features(spark, data_dir), names)


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score valid single requests once each and append them to the prediction log."""
    model = stored_model(spark, data_dir)
    scored = RO.scored_for_log(_valid(spark, data_dir, "single"), model)
    log = append_predictions(
        spark,
        scored.select("request_id", F.col("features_json").alias("features"),
                      F.col("churn_probability").alias("probability"),
                      F.col("churn_prediction").alias("prediction")),
        work_path(spark, "prediction-log"), model_version=TR.model_version(model))
    return log.select("request_id", F.col("probability").alias("churn_probability"),
                      F.col("prediction").alias("churn_prediction"),
                      F.col("features").alias("features_json"))


def explain_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability, class and top feature impacts of valid explain requests (not logged)."""
    model = stored_model(spark, data_dir)
    return RO.explain_valid(_valid(spark, data_dir, "explain"), model)
