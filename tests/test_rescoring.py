"""Scoring of subscribers without a label, and of requests that were logged before."""

from pyspark.sql import functions as F

from lapse.plans.prediction_history import replay
from lapse.plans.scoring import score_feature_table, score_unlabelled, stored_model
from lapse.session import new_run_path
from lapse.sources.tables import read_raw_tables


def test_unlabelled_scores_do_not_depend_on_the_labels(spark, sf0001):
    """Taking labels away gives the subscribers the scores they had with them."""
    tables = read_raw_tables(spark, sf0001)
    gone = tables["churn_labels"].where(F.crc32("msno") % 2 == 0)
    tables["churn_labels"] = tables["churn_labels"].where(F.crc32("msno") % 2 == 1)
    twice = gone.join(tables["members"].select("msno"), "msno").select("msno").orderBy("msno").limit(2).collect()
    copied, changed = (tables["members"].where(F.col("msno") == r.msno) for r in twice)
    tables["members"] = tables["members"].union(copied).union(changed.withColumn("city", F.lit(-1).cast(changed.schema["city"].dataType)))
    scored, contradicting = score_unlabelled(tables, stored_model(spark, sf0001))
    found = {r.msno: r.churn_probability for r in scored.collect()}
    labelled = {r.msno for r in tables["churn_labels"].collect()}
    profiles = {r.msno for r in tables["members"].select("msno").collect()}
    assert set(found) == profiles - labelled - {twice[1].msno}
    assert {r.msno for r in contradicting.collect()} == {twice[1].msno}
    before = {r.msno: r.churn_probability for r in score_feature_table(spark, sf0001).collect()}
    shared = set(found) & set(before)
    assert twice[0].msno in shared and all(abs(found[m] - before[m]) < 1e-12 for m in shared)


def test_replay_counts_readable_requests(spark, sf0001):
    """The log rows, some deliberately unreadable, are made up for the test."""
    texts = ['{"bd": 30}', '{"bd": "30"}', "{}", '{"bd": [1]}', '{"bd": 1}, "x": {}', "[1]", "null", "", None]
    rows = [(i, t, 0.25, i % 2, "a" if i else None) for i, t in enumerate(texts)]
    log = spark.createDataFrame(rows, "log_id long, features string, probability double, prediction int, model_version string")
    path = new_run_path(spark, "test-replay")
    out = {r.model_version: r for r in replay(spark, log, stored_model(spark, sf0001), path).collect()}
    assert {k: r.requests for k, r in out.items()} == {None: 1, "a": 2}
    assert out["a"].mean_logged_probability == 0.25
    assert {r.log_id for r in spark.read.parquet(f"{path}/quarantine").collect()} == {3, 4, 5, 6, 7}
