"""Request validation against an independent implementation written with Python's json module."""

import json
import math
import re

import pytest

from lapse.operators import requests as RO
from lapse.sources.tables import SCHEMAS, read_table

NUMBER_TEXT = re.compile(r"[ \t\n\x0b\f\r]*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?[ \t\n\x0b\f\r]*")


def _reject_constant(name):
    raise ValueError(name)


def expected(body: str, endpoint: str):
    """(features, top_n, reason) by the documented rules."""
    try:
        obj = json.loads(body, parse_constant=_reject_constant)
    except ValueError:
        return None, None, "malformed_json"
    if not isinstance(obj, dict):
        return None, None, "malformed_json"
    if "features" not in obj:
        return None, None, "missing_features"
    feats = obj["features"]
    if not isinstance(feats, dict):
        return None, None, "bad_features"
    out = {}
    for k, v in feats.items():
        if isinstance(v, bool):
            out[k] = 1.0 if v else 0.0
        elif isinstance(v, (int, float)) and math.isfinite(float(v)):
            out[k] = float(v)
        elif isinstance(v, str) and NUMBER_TEXT.fullmatch(v) and math.isfinite(float(v.strip(" \t\n\x0b\f\r"))):
            out[k] = float(v.strip(" \t\n\x0b\f\r"))
        else:
            return None, None, "bad_value"
    top_n = None
    if endpoint == "explain":
        top_n = obj.get("top_n", 10)
        integral = (isinstance(top_n, int) and not isinstance(top_n, bool)) or (
            isinstance(top_n, float) and top_n.is_integer())
        if not integral or top_n < 0 or top_n > 2 ** 31 - 1:
            return None, None, "bad_top_n"
        top_n = int(top_n)
    return out, top_n, None


# Made-up request bodies covering each rule.
BODIES = [
    ("single", '{"features": {"a": 1, "b": " 7 ", "c": true, "d": false, "a": 2}}'),
    ("single", '{"features": {}}'),
    ("single", '{}'),
    ("single", '[1, 2]'),
    ("single", '{"features": null}'),
    ("single", '{"features": [1]}'),
    ("single", '{"features": {"a": "abc"}}'),
    ("single", '{"features": {"a": "NaN"}}'),
    ("single", '{"features": {"a": ""}}'),
    ("single", '{"features": {"a": null}}'),
    ("single", '{"features": {"a": 1e400}}'),
    ("single", '{"features": {"a": 1}'),
    ("single", '{"feature": {"a": 1}}'),
    ("single", '{"features": {"caf\\u00e9": 1.5, "A ": 2}, "other": 1}'),
    ("explain", '{"features": {"a": 1}, "top_n": 3}'),
    ("explain", '{"features": {"a": 1}, "top_n": 0}'),
    ("explain", '{"features": {"a": 1}, "top_n": -2}'),
    ("explain", '{"features": {"a": 1}, "top_n": "five"}'),
    ("explain", '{"features": {"a": 1}}'),
    ("explain", '{"features": {"a": 1}, "top_n": null}'),
    ("single", '{"features": {"a": 1}, "top_n": "five"}'),
    ("single", '{\n  "features": {\n    "a": 0.5\n  }\n}'),
]


def check(rows):
    for r in rows:
        feats, top_n, reason = expected(r.body, r.endpoint)
        assert r.reject_reason == reason, (r.body, r.reject_reason, reason)
        assert r.top_n == top_n, r.body
        if reason is None:
            assert dict(r.features) == pytest.approx(feats), r.body
        else:
            assert r.features is None


def test_made_up_bodies(spark):
    import datetime as dt
    rows = [(i, dt.datetime(2017, 4, 1), e, b) for i, (e, b) in enumerate(BODIES)]
    df = spark.createDataFrame(rows, SCHEMAS["score_requests"])
    out = RO.validate_requests(spark, df).join(df.select("request_id", "body"), "request_id")
    check(out.collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_request_table(spark, scale):
    from tests.conftest import data_dir
    df = read_table(spark, data_dir(scale), "score_requests")
    joined = RO.validate_requests(spark, df.dropDuplicates(["request_id"])).join(
        df.dropDuplicates(["request_id"]).select("request_id", "body"), "request_id")
    check(joined.collect())


def test_alignment_fills_absent_names(spark):
    import datetime as dt
    df = spark.createDataFrame([(1, dt.datetime(2017, 4, 1), "single", '{"features": {"b": 2, "zz": 5}}'),
                                (2, dt.datetime(2017, 4, 1), "single", '{"features": {}}')],
                               SCHEMAS["score_requests"])
    valid = RO.valid_unique(RO.validate_requests(spark, df))
    got = {(r.request_id, r.feature): r.value for r in RO.align_features(valid, ["a", "b"]).collect()}
    assert got == {(1, "a"): 0.0, (1, "b"): 2.0, (2, "a"): 0.0, (2, "b"): 0.0}


def test_empty_map_is_scored_and_logged_as_null(spark, sf0001):
    import datetime as dt

    from lapse.plans.scoring import stored_model
    df = spark.createDataFrame([(1, dt.datetime(2017, 4, 1), "single", '{"features": {}}'),
                                (2, dt.datetime(2017, 4, 1), "single", '{"features": {"bd": 30}}'),
                                (2, dt.datetime(2017, 4, 1), "single", '{"features": {"bd": 30}}')],
                               SCHEMAS["score_requests"])
    valid = RO.valid_unique(RO.validate_requests(spark, df), "single")
    got = {r.request_id: r for r in RO.scored_for_log(valid, stored_model(spark, sf0001)).collect()}
    assert set(got) == {1, 2}
    assert got[1].features_json is None and 0.0 < got[1].churn_probability < 1.0
    assert json.loads(got[2].features_json) == {"bd": 30.0}


def test_text_after_the_body_is_malformed(spark):
    """The bodies, some deliberately broken, are made up for the test."""
    bodies = ['{"features": {}}', ' {"features": {}}\n', '{"features": {}} {}', '{"features": {}}, 1', '{"features": {}}] x', '{"features": {}} x']
    rows = [(str(i), None, "single", b) for i, b in enumerate(bodies)]
    checked = RO.validate_requests(spark, spark.createDataFrame(rows, "request_id string, received_at timestamp, endpoint string, body string"))
    assert {r.request_id: r.reject_reason for r in checked.collect()} == {
        "0": None, "1": None, **{str(i): "malformed_json" for i in range(2, 6)}}


def test_requests_are_scored_in_batches_by_large_models(spark, sf0001, monkeypatch):
    """One expression for tens of thousands of nodes takes longer to plan than the requests take to score."""
    from lapse.operators import trees as TR
    from lapse.plans.scoring import stored_model
    model = stored_model(spark, sf0001)
    valid = RO.valid_unique(RO.validate_requests(spark, read_table(spark, sf0001, "score_requests")), "single")
    small = {tuple(r) for r in RO.scored_for_log(valid, model).collect()}
    monkeypatch.setattr(TR, "MAX_EXPRESSION_NODES", 0)
    scored = RO.scored_for_log(valid, model)
    assert "MapInArrow" in scored._jdf.queryExecution().executedPlan().toString()
    assert small and {tuple(r) for r in scored.collect()} == small


def test_a_body_is_parsed_once(spark, sf0001):
    """Filters on the reject reason and all features come from one reading of the body."""
    valid = RO.validate_requests(spark, read_table(spark, sf0001, "score_requests")).where("reject_reason is null and endpoint = 'single'")
    plan = valid._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parse_json") + plan.count("parseJson") == 1
