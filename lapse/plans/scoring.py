"""Scoring, evaluation and explanation jobs on a stored tree model.

The model is read from ``model_trees`` and ``model_features`` in the data
folder; the feature rows are the full feature build as a lazy plan. Scoring
compiles the trees into JVM expressions; Shapley values run in a vectorised
NumPy kernel inside ``mapInArrow``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapse.operators import metrics as MX
from lapse.operators import shap as SH
from lapse.operators import trees as TR
from lapse.operators.members import UNKNOWN
from lapse.operators.snapshots import agreed_profiles
from lapse.plans.features import assemble_features, stored_full_features
from lapse.session import join_path, new_run_path, work_path
from lapse.sources.prediction_log import LOG_COLUMNS, append_predictions
from lapse.sources.tables import read_raw_tables, read_table

SCORE_SCHEMA = "msno STRING, churn_probability DOUBLE, churn_prediction INT"


def stored_model(spark: SparkSession, data_dir: str) -> TR.TreeModel:
    return TR.load_model(read_table(spark, data_dir, "model_trees"),
                         read_table(spark, data_dir, "model_features"))


def scored_features(spark: SparkSession, data_dir: str, model: TR.TreeModel | None = None,
                    extra=("is_churn",)) -> DataFrame:
    model = model or stored_model(spark, data_dir)
    feats = stored_full_features(spark, data_dir)
    return TR.score(feats, model, keep=("msno", *extra))


def write_scores_csv(spark: SparkSession, scored: DataFrame, path: str) -> DataFrame:
    """Write a headered CSV of msno, probability and class; return it read back."""
    scored.select("msno", "churn_probability", "churn_prediction").write \
        .option("header", True).csv(path)
    return spark.read.option("header", True).schema(SCORE_SCHEMA).csv(path)


def score_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every feature row with the stored model and write the predictions CSV."""
    scored = scored_features(spark, data_dir, extra=())
    return write_scores_csv(spark, scored, join_path(new_run_path(spark, "scores"), "predictions.csv"))


def score_unlabelled(tables: dict[str, DataFrame], model: TR.TreeModel) -> tuple[DataFrame, DataFrame]:
    """Scores of the subscribers without a label, and the profiles that contradict each other.

    Features are those of the full build, with these subscribers in place of the labelled ones. Equal
    profile rows count once; a subscriber whose rows differ is not scored.
    """
    members = tables["members"].join(tables["churn_labels"].select("msno"), "msno", "left_anti")
    profiles = agreed_profiles(members)
    spine = profiles.select("msno", F.lit(None).cast("int").alias("is_churn"))
    features = assemble_features(spine, profiles, tables["transactions"], tables["user_logs"])
    return TR.score(features, model, keep=("msno",)), members.join(spine, "msno", "left_anti")


def score_unlabelled_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score those whose outcome is not known yet, whom a campaign can still reach; writes a CSV.

    Contradicting profiles are set aside in a table beside it.
    """
    run = new_run_path(spark, "unlabelled-scores")
    scored, contradicting = score_unlabelled(read_raw_tables(spark, data_dir), stored_model(spark, data_dir))
    contradicting.write.parquet(join_path(run, "contradicting-profiles"))
    return write_scores_csv(spark, scored, join_path(run, "predictions.csv"))


def _eval_input(spark, data_dir, extra=()):
    s = scored_features(spark, data_dir, extra=("is_churn", *extra))
    return s.select("msno", *extra, F.col("churn_probability").alias("p"),
                    F.col("is_churn").alias("y"), "churn_prediction")


def fixed_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log loss and exact ROC AUC of the stored model against the labels."""
    return MX.evaluation(_eval_input(spark, data_dir))


def confusion_at_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of the stored model's class at threshold 0.5."""
    return MX.confusion(_eval_input(spark, data_dir))


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted probability against observed churn rate in ten equal-width bins."""
    return MX.calibration(_eval_input(spark, data_dir))


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """True and false positive rates at every distinct score."""
    return MX.roc_points(_eval_input(spark, data_dir))


def auc_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC and log loss within each age group."""
    s = _eval_input(spark, data_dir, extra=("age_group",)).withColumn(
        "age_group", F.coalesce(F.col("age_group"), F.lit(UNKNOWN)))
    return MX.evaluation(s, group_cols=["age_group"])


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC from quantile bins: cheap at any scale, within a few thousandths."""
    return MX.approx_auc(_eval_input(spark, data_dir))


def feature_split_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 model features by the number of splits that use them."""
    return TR.split_importance(read_table(spark, data_dir, "model_trees"),
                               read_table(spark, data_dir, "model_features"))


def model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features, trees, leaves, depth and base value of the stored model."""
    trees = read_table(spark, data_dir, "model_trees").dropDuplicates(["tree_id", "node_id"])
    model = stored_model(spark, data_dir)
    counts = trees.agg(F.countDistinct("tree_id").cast("int").alias("num_trees"),
                       F.count_if(F.col("feature").isNull()).alias("num_leaves"))
    depth = max(TR.tree_depth(t) for t in model.trees)
    return counts.select(F.lit(len(model.features)).cast("int").alias("num_features"), "num_trees",
                         "num_leaves", F.lit(depth).cast("int").alias("max_depth"),
                         F.lit(TR.base_value(model)).cast("double").alias("base_value"))


# ------------------------------------------------------------------ explanations


def feature_impacts(spark: SparkSession, feats: DataFrame, model: TR.TreeModel,
                    key_cols=("msno",)) -> DataFrame:
    """``key_cols`` plus ``impacts`` (array in model feature order) for every row."""
    tables = SH.build_tables(model)
    present = set(feats.columns)
    cols = [TR.feature_value(model, f, present) for f in model.features]
    staged = feats.select(*key_cols, *[c.alias(f"_f{i}") for i, c in enumerate(cols)])
    return SH.with_impacts(staged, tables, list(key_cols), [f"_f{i}" for i in range(len(cols))])


def long_impacts(impacts: DataFrame, model: TR.TreeModel, key: str = "msno") -> DataFrame:
    names = F.array(*[F.lit(f) for f in model.features])
    return impacts.select(key, F.posexplode(SH.IMPACTS_COLUMN).alias("feature_index", "impact")).select(
        key, F.col("feature_index").cast("int"), names[F.col("feature_index")].alias("feature"), "impact")


def shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (subscriber, model feature) exact Shapley impact in log-odds."""
    model = stored_model(spark, data_dir)
    return long_impacts(feature_impacts(spark, stored_full_features(spark, data_dir), model), model)


def shap_global_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute and mean signed impact of each model feature over all subscribers."""
    per = shap_values(spark, data_dir)
    agg = per.groupBy("feature_index", "feature").agg(
        F.avg(F.abs("impact")).alias("mean_abs_impact"), F.avg("impact").alias("mean_impact"))
    w = Window.orderBy(F.desc("mean_abs_impact"), F.asc("feature_index"))
    return agg.select(F.row_number().over(w).cast("int").alias("rank"), "feature_index", "feature",
                      "mean_abs_impact", "mean_impact")


def explain_feature_table(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Probability, class and the ten largest impacts of every subscriber, in one pass.

    Scores are computed in the JVM and carried through the Shapley kernel as
    key columns, so the feature plan runs once and no join is needed.
    """
    model = stored_model(spark, data_dir)
    feats = stored_full_features(spark, data_dir)
    inputs = [c for c in model.features if c in feats.columns]
    scored = TR.score(feats, model, keep=("msno", *inputs))
    imp = feature_impacts(spark, scored, model,
                          key_cols=("msno", "churn_probability", "churn_prediction"))
    return imp.select("msno", "churn_probability", "churn_prediction",
                      SH.top_impacts(F.col(SH.IMPACTS_COLUMN), model, F.lit(top_n)).alias("top_features"))


def top_risk_subscribers_explained(spark: SparkSession, data_dir: str, k: int = 100,
                                   top_n: int = 5) -> DataFrame:
    """The k highest-risk subscribers with the five impacts behind each score.

    The top-k is taken on scores first (a bounded ``limit``), so Shapley
    values are computed for k rows only.
    """
    model = stored_model(spark, data_dir)
    feats = stored_full_features(spark, data_dir)
    scored = TR.score(feats, model, keep=tuple(["msno"] + [c for c in model.features if c in feats.columns]))
    top = scored.orderBy(F.desc("churn_probability"), F.asc("msno")).limit(k)
    imp = feature_impacts(spark, top, model, key_cols=("msno", "churn_probability"))
    w = Window.orderBy(F.desc("churn_probability"), F.asc("msno"))
    return imp.select(F.row_number().over(w).cast("int").alias("rank"), "msno", "churn_probability",
                      SH.top_impacts(F.col(SH.IMPACTS_COLUMN), model, F.lit(top_n)).alias("top_features"))


def log_batch_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the whole feature table and append it to the prediction log under one timestamp."""
    scored = scored_features(spark, data_dir, extra=())
    rows = scored.select(F.lit(None).cast("string").alias("features"),
                         F.col("churn_probability").alias("probability"),
                         F.col("churn_prediction").alias("prediction"))
    return append_predictions(spark, rows, work_path(spark, "prediction-log"), model_version=TR.model_version(stored_model(spark, data_dir))).select(*LOG_COLUMNS)
