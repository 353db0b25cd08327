"""The lasting prediction log: unique ids, repeated runs, and entries that a stopped run left behind."""

from pyspark.sql import functions as F

from lapse.plans import prediction_history as PH
from lapse.plans import requests, scoring
from lapse.session import join_path
from lapse.sources import prediction_log as PL
from lapse.sources.tables import read_table


def predictions(spark, n):
    return spark.range(n).repartition(3).select(F.lit(None).cast("string").alias("features"), (F.col("id") / n).alias("probability"), F.lit(0).alias("prediction"))


def test_history_keeps_all_and_repeats_nothing(spark, sf0001):
    before = {r.log_id: tuple(r) for r in read_table(spark, sf0001, "prediction_log").collect()}
    new = scoring.score_feature_table(spark, sf0001).count() + requests.score_requests(spark, sf0001).count()
    for _ in range(2):
        rows = PH.append_to_prediction_history(spark, sf0001).collect()
        ids = {r.log_id for r in rows}
        assert len(ids) == len(rows) == len(before) + new
        assert {r.log_id: tuple(r) for r in rows if r.log_id in before} == before
    added = [r for r in rows if r.log_id not in before]
    assert len({r.model_version for r in added}) == 1 and added[0].model_version not in {r[5] for r in before.values()}
    assert len({r.scored_at for r in added if r.features is None}) <= 2


def test_two_runs_leave_both_batches_in_one_log(spark, sf0001):
    first = {r.log_id for r in scoring.log_batch_predictions(spark, sf0001).collect()}
    second = {r.log_id for r in scoring.log_batch_predictions(spark, sf0001).collect()}
    log = {r.log_id for r in PL.read_log(spark, scoring.work_path(spark, "prediction-log")).select("log_id").collect()}
    assert first and len(first) == len(second) and not first & second and first | second <= log


def test_a_stopped_run_leaves_no_trace(spark, tmp_path):
    path = str(tmp_path / "log")
    PL.append_predictions(spark, predictions(spark, 5), path, key="a")
    half = predictions(spark, 9).withColumn("offset", F.lit(1).cast("long"))
    half.write.parquet(join_path(path, "entries", "batch_id=stopped"))
    PL.append_predictions(spark, predictions(spark, 7), path, key="b")
    assert PL.append_predictions(spark, predictions(spark, 7), path, key="b").count() == 7
    log = PL.read_log(spark, path)
    assert log.count() == 12 and log.select("log_id").distinct().count() == 12


def test_a_taken_number_is_not_taken_again(spark, tmp_path):
    """Another writer enters its batch between this one's look at the ledger and its own entry."""
    path, real = str(tmp_path / "log"), PL.create_once
    calls = []

    def late(spark, target, text):
        calls.append(target)
        if len(calls) == 1:
            PL.append_predictions(spark, predictions(spark, 4), path, key="other")
        return real(spark, target, text)

    PL.create_once = late
    try:
        assert PL.append_predictions(spark, predictions(spark, 6), path, key="own").count() == 6
    finally:
        PL.create_once = real
    log = PL.read_log(spark, path)
    assert log.count() == 10 and log.select("log_id").distinct().count() == 10
