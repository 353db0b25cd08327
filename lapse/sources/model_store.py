"""Saved models: node table, feature list with preparation, and model card.

Layout of a model folder::

    trees/       Parquet node table (tree_id, node_id, feature, threshold,
                 left_child, right_child, leaf_value, cover)
    features/    Parquet (feature_index, feature, kind, levels)
    card/        JSON model card, one record
    importance/  Parquet split-count importance
    curve/       Parquet per-round training and validation log loss

Loading a folder that does not exist raises.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.operators.trees import NODE_SCHEMA, TreeModel, load_model, node_table
from lapse.session import join_path

FEATURES_SCHEMA = "feature_index INT, feature STRING, kind STRING, levels ARRAY<STRING>"


def save_model(spark: SparkSession, model: TreeModel, path: str, kinds: dict[str, str]) -> None:
    spark.createDataFrame(node_table(model), NODE_SCHEMA).coalesce(1).write.mode("overwrite") \
        .parquet(join_path(path, "trees"))
    rows = [(i, f, kinds.get(f, "numeric"), model.categorical.get(f)) for i, f in enumerate(model.features)]
    spark.createDataFrame(rows, FEATURES_SCHEMA).coalesce(1).write.mode("overwrite") \
        .parquet(join_path(path, "features"))


def load_saved_model(spark: SparkSession, path: str) -> TreeModel:
    trees = spark.read.parquet(join_path(path, "trees"))
    feats = spark.read.parquet(join_path(path, "features"))
    categorical = {r["feature"]: list(r["levels"]) for r in
                   feats.where(F.col("levels").isNotNull()).collect()}
    return load_model(trees, feats.select("feature_index", "feature"), categorical)


def model_kinds(spark: SparkSession, path: str) -> dict[str, str]:
    return {r["feature"]: r["kind"] for r in spark.read.parquet(join_path(path, "features")).collect()}


def model_trees_frame(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(join_path(path, "trees"))


def model_features_frame(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(join_path(path, "features")).select("feature_index", "feature")


CURVE_SCHEMA = "round INT, train_logloss DOUBLE, valid_logloss DOUBLE, is_best BOOLEAN"


def save_curve(spark: SparkSession, fit, path: str) -> None:
    """Per-round losses of the fit that produced the model, beside it."""
    rows = [(r + 1, float(fit.train_curve[r]), float(fit.valid_curve[r]), r + 1 == fit.best_round)
            for r in range(fit.rounds_evaluated)]
    spark.createDataFrame(rows, CURVE_SCHEMA).coalesce(1).write.parquet(join_path(path, "curve"))


def read_curve(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(join_path(path, "curve"))


def write_card(spark: SparkSession, card: DataFrame, path: str) -> None:
    card.coalesce(1).write.json(join_path(path, "card"))


def read_card(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).json(join_path(path, "card"))
