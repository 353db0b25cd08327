"""Streams stopped and restarted between batches end with the batch results."""

import pytest
from pyspark.sql import functions as F

from lapse.operators import transactions as TX
from lapse.operators import usage as U
from lapse.plans import features as PF
from lapse.plans import requests as R
from lapse.plans.scoring import stored_model
from lapse.sources.tables import RAW_TABLES, read_table
from lapse.streaming import requests as SR
from lapse.streaming import transactions as ST
from lapse.streaming import upsert as UP
from lapse.streaming import usage as SU
from tests.compare import _key, close, spark_rows


def same_rows(a, b):
    ra, rb = sorted(spark_rows(a), key=_key), sorted(spark_rows(b), key=_key)
    assert list(a.columns) == list(b.columns)
    assert len(ra) == len(rb)
    for x, y in zip(ra, rb):
        assert close(x, y), (x, y)


def parts(df, n):
    tagged = df.withColumn("_p", F.pmod(F.monotonically_increasing_id(), F.lit(n)))
    return [tagged.where(F.col("_p") == i).drop("_p") for i in range(n)]


def feed(src, dfs):
    for d in dfs:
        d.coalesce(1).write.mode("append").parquet(src)


def drain(queries):
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()


@pytest.fixture
def dirs(tmp_path):
    return str(tmp_path / "src"), str(tmp_path / "out")


def test_request_scoring_survives_restart_and_redelivery(spark, sf0001, dirs):
    src, out = dirs
    model = stored_model(spark, sf0001)
    p = parts(read_table(spark, sf0001, "score_requests"), 4)
    feed(src, p[:2])
    drain(SR.start_request_scoring(spark, src, model, out, max_files_per_trigger=1))
    feed(src, p[2:] + [p[0]])
    drain(SR.start_request_scoring(spark, src, model, out, max_files_per_trigger=1))
    drain(SR.start_request_scoring(spark, src, model, out))
    same_rows(SR.read_log(spark, out), R.score_requests(spark, sf0001))
    q = SR.read_quarantine(spark, out)
    assert q.count() == q.select("request_id").distinct().count()


def test_usage_totals_stream(spark, sf0001, dirs):
    src, out = dirs
    p = parts(read_table(spark, sf0001, "user_logs"), 3)
    feed(src, p[:1])
    drain(SU.start_usage_totals(spark, src, out, max_files_per_trigger=1))
    feed(src, p[1:])
    drain(SU.start_usage_totals(spark, src, out, max_files_per_trigger=1))
    batch = U.usage_totals_with_recent(U.usage_window_capped(read_table(spark, sf0001, "user_logs")))
    same_rows(SU.read_totals(spark, out), batch)


def test_transaction_state_stream(spark, sf0001, dirs):
    src, out = dirs
    p = parts(read_table(spark, sf0001, "transactions"), 3)
    feed(src, [p[2], p[0]])
    drain(ST.start_transaction_state(spark, src, out, max_files_per_trigger=1))
    feed(src, [p[1], p[2]])
    drain(ST.start_transaction_state(spark, src, out, max_files_per_trigger=1))
    same_rows(ST.read_state(spark, out), TX.transaction_features(read_table(spark, sf0001, "transactions")))


def test_payment_stream_plans_no_python_per_subscriber(spark, sf0001, dirs):
    """Batches are joined and aggregated as a whole: no operator keeps state or calls Python by subscriber."""
    src, out = dirs
    feed(src, parts(read_table(spark, sf0001, "transactions"), 1))
    query = ST.start_transaction_state(spark, src, out)
    query.awaitTermination()
    assert query.lastProgress.numInputRows > 0 and not query.lastProgress.stateOperators


def test_feature_upsert_is_idempotent(spark, sf0001, tmp_path):
    store = str(tmp_path / "store")
    split = {t: parts(read_table(spark, sf0001, t), 3) for t in RAW_TABLES}
    for n in range(3):
        UP.apply_increment(spark, store, n, {t: split[t][n] for t in RAW_TABLES})
        if n == 1:
            UP.apply_increment(spark, store, n, {t: split[t][n] for t in RAW_TABLES})
    UP.apply_increment(spark, store, 0, {t: split[t][0] for t in RAW_TABLES})
    same_rows(UP.read_current(spark, store), PF.full_feature_plan(spark, sf0001))
    with pytest.raises(ValueError):
        UP.apply_increment(spark, store, 5, {t: split[t][0] for t in RAW_TABLES})


def test_serving_model_switches_between_batches(spark, sf0001, tmp_path):
    from lapse.operators import trees as TR
    from lapse.streaming import serving as SV
    src, out, serving = (str(tmp_path / d) for d in ("src", "out", "serving"))
    model = stored_model(spark, sf0001)
    SV.publish_model(spark, serving, model, {}, 1)
    p = parts(read_table(spark, sf0001, "score_requests"), 2)
    feed(src, p[:1])
    SV.start_scoring_with_reload(spark, src, serving, out).awaitTermination()
    # A second model made up for the test: the first ten trees of the stored one.
    smaller = TR.TreeModel(model.features, model.trees[:10], model.tree_ids[:10])
    SV.publish_model(spark, serving, smaller, {}, 2)
    feed(src, p[1:] + p[:1])
    SV.start_scoring_with_reload(spark, src, serving, out).awaitTermination()
    log = SV.read_log(spark, out)
    assert log.count() == log.select("request_id").distinct().count()
    assert R.score_requests(spark, sf0001).count() == log.count()
    assert {r.model_version for r in log.select("model_version").distinct().collect()} == {1, 2}


def test_explain_stream_answers_each_request_once(spark, sf0001, dirs):
    src, out = dirs
    model = stored_model(spark, sf0001)
    p = parts(read_table(spark, sf0001, "score_requests"), 3)
    feed(src, p[:1])
    drain(SR.start_request_explaining(spark, src, model, out, max_files_per_trigger=1))
    feed(src, p[1:] + p[:1])
    drain(SR.start_request_explaining(spark, src, model, out, max_files_per_trigger=1))
    same_rows(SR.read_answers(spark, out), R.explain_requests(spark, sf0001))
