"""Scoring requests: validation, de-duplication, alignment, scoring and explanation.

All steps are per-row projections except the de-duplication of redelivered
requests, a ``dropDuplicates`` on ``request_id`` whose copies are combined
map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.functions import requests as RQ
from lapse.operators import shap as SH
from lapse.operators import trees as TR


def validate_requests(spark: SparkSession, requests: DataFrame) -> DataFrame:
    """One row per request row: typed features and top_n, or the first reject reason."""
    RQ.allow_duplicate_keys(spark)
    return RQ.parsed_requests(requests.select("request_id", "received_at", "endpoint", "body")).drop("body")


def valid_unique(validated: DataFrame, endpoint: str | None = None) -> DataFrame:
    """Valid requests, one per request_id (redelivered copies are identical)."""
    out = validated.where(F.col("reject_reason").isNull())
    if endpoint is not None:
        out = out.where(F.col("endpoint") == endpoint)
    return out.dropDuplicates(["request_id"])


def align_features(valid: DataFrame, model_features: list[str]) -> DataFrame:
    """One row per (request, model feature): the request's value or 0."""
    names = F.array(*[F.lit(f) for f in model_features])
    values = F.array(*[RQ.aligned_value(F.col("features"), f) for f in model_features])
    return valid.select("request_id", F.posexplode(values).alias("feature_index", "value")).select(
        "request_id", F.col("feature_index").cast("int"), names[F.col("feature_index")].alias("feature"),
        "value")


def score_valid(valid: DataFrame, model: TR.TreeModel, keep=("request_id",)) -> DataFrame:
    """Probability and class of each request from its sparse feature map."""
    return TR.score(valid, model, keep, lambda f: RQ.model_value_sql("features", f, model.categorical))


def scored_for_log(valid_single: DataFrame, model: TR.TreeModel) -> DataFrame:
    """request_id, churn_probability, churn_prediction and features_json of each single request."""
    scored = score_valid(valid_single.select("request_id", "features"), model,
                         keep=("request_id", "features"))
    return scored.select("request_id", "churn_probability", "churn_prediction",
                         RQ.features_json(F.col("features")).alias("features_json"))


def explain_valid(valid_explain: DataFrame, model: TR.TreeModel) -> DataFrame:
    """Probability, class and the top_n largest impacts of each explain request."""
    scored = score_valid(valid_explain, model, keep=("request_id", "top_n", "features"))
    staged = scored.select("request_id", "top_n", "churn_probability", "churn_prediction",
                           *[F.expr(RQ.model_value_sql("features", f, model.categorical)).alias(f"_f{i}")
                             for i, f in enumerate(model.features)])
    imp = SH.with_impacts(staged, SH.build_tables(model),
                          ["request_id", "top_n", "churn_probability", "churn_prediction"],
                          [f"_f{i}" for i in range(len(model.features))])
    return imp.select("request_id", "churn_probability", "churn_prediction",
                      SH.top_impacts(F.col(SH.IMPACTS_COLUMN), model, F.col("top_n")).alias("top_features"))
