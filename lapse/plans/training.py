"""Training, cross-validation and trained-model jobs.

The training job reads the stored feature table (failing if it is missing),
derives the model's feature list and preparation, splits 80/20 by class with
a seeded hash, weights the minority class, fits boosted trees with early
stopping, saves the model with its preparation, and publishes a model card
and split-count importance beside it. Jobs that score or explain with the
trained model load the model saved for the same inputs.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import logging
import statistics

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.operators import boosting as B
from lapse.operators import metrics as MX
from lapse.operators import preparation as P
from lapse.operators import sampling as S
from lapse.operators import trees as TR
from lapse.plans import features as PF
from lapse.plans.scoring import feature_impacts, long_impacts, write_scores_csv
from lapse.session import cut_lineage, join_path, new_run_id, new_run_path
from lapse.sources import model_store as MS
from lapse.sources import registry as RG
from lapse.sources.prediction_log import LOG_COLUMNS, append_predictions
from lapse.sources.tables import read_raw_tables

MODEL_NAME = "churn_boosted_trees"
MODEL_VERSION = "1.0.0"
CARD_SCHEMA = ("model_name STRING, version STRING, trained_at STRING, val_logloss DOUBLE, "
               "val_auc DOUBLE, num_features INT, num_trees INT, run_id STRING")
CV_FOLDS = 5
log = logging.getLogger(__name__)


@dataclasses.dataclass
class TrainingRun:
    model: TR.TreeModel
    kinds: dict[str, str]
    fit: B.FitResult
    card: DataFrame
    model_path: str


def _recipe(params: B.BoostingParams, **extra) -> dict:
    return {**dataclasses.asdict(params), **extra}


def prepared(feats: DataFrame):
    """Model feature list and the prepared matrix (msno, is_churn, features as doubles)."""
    flist = P.model_feature_list(feats)
    matrix = P.model_matrix(feats, flist)
    return flist, matrix


def scored_rows(df: DataFrame, model: TR.TreeModel) -> DataFrame:
    """Score prepared rows, whose categories already are the level numbers that the model was fitted to."""
    return TR.score(df, dataclasses.replace(model, categorical={}), keep=("msno", "is_churn")).select(
        "msno", F.col("churn_probability").alias("p"), F.col("is_churn").alias("y"), "churn_prediction")


def train_model(spark: SparkSession, feats: DataFrame, model_path: str,
                params: B.BoostingParams = B.BoostingParams()) -> TrainingRun:
    """Fit, save and describe one model from a feature table."""
    flist, matrix = prepared(feats)
    names = [f for f, _ in flist]
    kinds = dict(flist)
    categorical = {f: P.CATEGORICAL_LEVELS[f] for f, k in flist if k == "categorical"}
    split = S.stratified_holdout(matrix, 0.2, params.seed).withColumn("fold", F.col("is_valid").cast("int"))
    valid = split.where("is_valid")
    fit, = B.fit_folds(split, names, [1], params, categorical)
    MS.save_model(spark, fit.model, model_path, kinds)
    MS.save_curve(spark, fit, model_path)
    saved = MS.load_saved_model(spark, model_path)
    ev = MX.evaluation(scored_rows(valid.select("msno", "is_churn", *names), saved)).first()
    card = spark.createDataFrame([(
        MODEL_NAME, MODEL_VERSION, dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S"),
        round(ev["log_loss"], 4), None if ev["roc_auc"] is None else round(ev["roc_auc"], 4),
        len(names), len(saved.trees), new_run_id())], CARD_SCHEMA)
    MS.write_card(spark, card, model_path)
    TR.split_importance(MS.model_trees_frame(spark, model_path), MS.model_features_frame(spark, model_path)) \
        .write.parquet(join_path(model_path, "importance"))
    return TrainingRun(saved, kinds, fit, MS.read_card(spark, model_path, CARD_SCHEMA), model_path)


def run_training(spark: SparkSession, data_dir: str,
                 params: B.BoostingParams = B.BoostingParams()) -> TrainingRun:
    """Train on the published feature table, an error if there is none, and save under the key of these inputs."""
    feats = PF.current_features(spark, data_dir)
    key = RG.input_key(spark, data_dir, _recipe(params))
    return train_model(spark, feats, RG.new_entry_run(spark, key, "models"), params)


def trained_model_path(spark: SparkSession, data_dir: str,
                       params: B.BoostingParams = B.BoostingParams()) -> str:
    """Folder of the model saved for these inputs, training one first if none exists."""
    key = RG.input_key(spark, data_dir, _recipe(params))
    path = RG.latest_entry_run(spark, key, "models", "card/_SUCCESS")
    if path is None:
        PF.stored_full_features(spark, data_dir)
        path = run_training(spark, data_dir, params).model_path
    return path


# ---------------------------------------------------------------- jobs


def fill_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """msno with age_group and gender, NULL made the explicit level 'unknown'."""
    feats = PF.stored_full_features(spark, data_dir)
    return P.fill_categories(feats.select("msno", "age_group", "gender"))


def drop_constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values of each model candidate after filling, and whether it is dropped."""
    return P.distinct_counts(PF.stored_full_features(spark, data_dir)).drop("i")


def model_feature_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ordered model inputs chosen by type and constancy."""
    flist = P.model_feature_list(PF.stored_full_features(spark, data_dir))
    return spark.createDataFrame([(i, f, k) for i, (f, k) in enumerate(flist)],
                                 "feature_index INT, feature STRING, kind STRING")


def stratified_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """80/20 split of labelled subscribers keeping the churn share."""
    labels = read_raw_tables(spark, data_dir, ("churn_labels",))["churn_labels"]
    return S.stratified_holdout(labels, 0.2, S.DEFAULT_SEED).select("msno", "is_churn", "is_valid")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five seeded folds with balanced churn shares."""
    labels = read_raw_tables(spark, data_dir, ("churn_labels",))["churn_labels"]
    return S.stratified_folds(labels, CV_FOLDS, S.DEFAULT_SEED).select("msno", "is_churn", "fold")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balancing weight of each class over all labelled rows."""
    return S.class_weights(read_raw_tables(spark, data_dir, ("churn_labels",))["churn_labels"])


def train_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on an 80/20 stratified split with early stopping, save, return the model card."""
    PF.stored_full_features(spark, data_dir)
    return run_training(spark, data_dir).card


def fit_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted model as a node table (best-round trees)."""
    path = trained_model_path(spark, data_dir)
    return MS.model_trees_frame(spark, path)


def early_stopping_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-round training and validation log loss of the saved fit, and the kept round."""
    return MS.read_curve(spark, trained_model_path(spark, data_dir))


def _model_and_features(spark, data_dir):
    path = trained_model_path(spark, data_dir)
    return path, MS.load_saved_model(spark, path), PF.stored_full_features(spark, data_dir)


def score_with_trained_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every subscriber with the saved trained model and write the predictions CSV."""
    _, model, feats = _model_and_features(spark, data_dir)
    scored = TR.score(feats, model)
    return write_scores_csv(spark, scored, join_path(new_run_path(spark, "trained-scores"), "predictions.csv"))


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score with the model in memory and after saving and loading it again."""
    path, model, feats = _model_and_features(spark, data_dir)
    copy = join_path(new_run_path(spark, "roundtrip"), "model")
    MS.save_model(spark, model, copy, MS.model_kinds(spark, path))
    loaded = MS.load_saved_model(spark, copy)
    if loaded.features != model.features:
        raise ValueError("loaded model changed its feature list")
    inputs = [c for c in model.features if c in feats.columns]
    before = TR.score(feats, model, keep=("msno", *inputs)).select(
        "msno", *inputs, F.col("churn_probability").alias("probability_before"))
    after = TR.score(before, loaded, keep=("msno", "probability_before"))
    return after.select("msno", "probability_before", F.col("churn_probability").alias("probability_after"))


def shap_values_trained_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (subscriber, feature) Shapley impacts under the trained model."""
    _, model, feats = _model_and_features(spark, data_dir)
    return long_impacts(feature_impacts(spark, feats, model), model)


def trained_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 features of the trained model by number of splits."""
    path = trained_model_path(spark, data_dir)
    return spark.read.parquet(join_path(path, "importance"))


# ---------------------------------------------------------------- cross-validation


def cross_validation_runs(spark: SparkSession, feats: DataFrame, params: B.BoostingParams = B.BoostingParams(),
                          k: int = CV_FOLDS) -> DataFrame:
    """fold, valid_rows, logloss, auc, num_trees for k stratified folds, all fitted in the same jobs."""
    flist, matrix = prepared(feats)
    names = [f for f, _ in flist]
    categorical = {f: P.CATEGORICAL_LEVELS[f] for f, kd in flist if kd == "categorical"}
    folds = cut_lineage(S.stratified_folds(matrix, k, params.seed))
    rows = []
    for fold, fit in enumerate(B.fit_folds(folds, names, list(range(1, k + 1)), params, categorical), 1):
        ev = MX.evaluation(scored_rows(folds.where(F.col("fold") == fold), fit.model)).first()
        rows.append((fold, int(ev["rows"]), float(ev["log_loss"]), None if ev["roc_auc"] is None else float(ev["roc_auc"]), len(fit.model.trees)))
    return spark.createDataFrame(rows, "fold INT, valid_rows BIGINT, logloss DOUBLE, auc DOUBLE, num_trees INT")


def _cv_key(spark, data_dir, params):
    return RG.input_key(spark, data_dir, _recipe(params, cv=CV_FOLDS))


def run_cross_validation(spark: SparkSession, data_dir: str,
                         params: B.BoostingParams = B.BoostingParams()) -> DataFrame:
    feats = PF.stored_full_features(spark, data_dir)
    path = RG.new_entry_run(spark, _cv_key(spark, data_dir, params), "cv")
    cross_validation_runs(spark, feats, params).coalesce(1) \
        .write.parquet(join_path(path, "folds"))
    return spark.read.parquet(join_path(path, "folds"))


def cv_summary(folds: DataFrame) -> DataFrame:
    """Mean and population deviation of fold metrics, fold lists in fold order, rounded last."""
    rows = sorted(folds.collect(), key=lambda r: r["fold"])
    ll = [r["logloss"] for r in rows]
    auc = [r["auc"] for r in rows]
    spark = folds.sparkSession
    r4 = lambda v: None if v is None else round(v, 4)
    ok = all(a is not None for a in auc)
    return spark.createDataFrame([(
        r4(statistics.fmean(ll)), r4(statistics.pstdev(ll)),
        r4(statistics.fmean(auc)) if ok else None, r4(statistics.pstdev(auc)) if ok else None,
        [r4(v) for v in ll], [r4(v) for v in auc], new_run_id())],
        "mean_logloss DOUBLE, std_logloss DOUBLE, mean_auc DOUBLE, std_auc DOUBLE, "
        "fold_loglosses ARRAY<DOUBLE>, fold_aucs ARRAY<DOUBLE>, run_id STRING")


def cross_validate_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold stratified cross-validation: per-fold lists and summary; saves no model."""
    return cv_summary(run_cross_validation(spark, data_dir))


def cv_fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-fold validation rows, log loss, AUC and kept trees of the cross-validation runs."""
    path = RG.latest_entry_run(spark, _cv_key(spark, data_dir, B.BoostingParams()), "cv", "folds/_SUCCESS")
    if path is not None:
        return spark.read.parquet(join_path(path, "folds"))
    return run_cross_validation(spark, data_dir)


# ---------------------------------------------------------------- scheduled run


def retention_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features, training, batch scoring and prediction logging in order; stop at the first failure."""
    run_dir = new_run_path(spark, "retention-run")
    stages = []
    state = {}

    def features_stage():
        tables = read_raw_tables(spark, data_dir)
        state["feats"] = PF.build_feature_table(spark, tables, join_path(run_dir, "features.parquet"),
                                                cohort_fraction=0.1, seed=S.DEFAULT_SEED)
        return state["feats"].count()

    def train_stage():
        state["run"] = train_model(spark, state["feats"], join_path(run_dir, "model"))
        return state["run"].card.count()

    def score_stage():
        scored = TR.score(state["feats"], state["run"].model)
        state["scores"] = write_scores_csv(spark, scored, join_path(run_dir, "predictions.csv"))
        return state["scores"].count()

    def log_stage():
        rows = state["scores"].select(F.lit(None).cast("string").alias("features"),
                                      F.col("churn_probability").alias("probability"),
                                      F.col("churn_prediction").alias("prediction"))
        return append_predictions(spark, rows, join_path(run_dir, "prediction_log")).select(*LOG_COLUMNS).count()

    failed = False
    for name, fn in (("features", features_stage), ("train", train_stage), ("score", score_stage),
                     ("log", log_stage)):
        if failed:
            stages.append((name, "failed", None))
            continue
        try:
            stages.append((name, "done", int(fn())))
        except Exception:
            log.exception("retention run %s: stage %s failed; later stages are skipped", run_dir, name)
            failed = True
            stages.append((name, "failed", None))
    return spark.createDataFrame(stages, "stage STRING, status STRING, rows_written BIGINT")
