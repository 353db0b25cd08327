"""Drift between requested and stored feature values, against a count over all values."""

import random

import pytest

from lapse.operators.drift import feature_drift
from lapse.plans import requests


def share(values, x):
    return sum(v <= x for v in values) / len(values)


def test_gaps_match_brute_force(spark):
    rng = random.Random(4)
    rows = [(rng.choice([0, 0, 0, 7]), rng.gauss(0, 50), "x") for _ in range(900)]
    maps = [{"plan": float(rng.choice([0, 7, 9])), "secs": rng.gauss(20, 50)} for _ in range(400)]
    maps += [{}, {"Plan": 1.0}, {"label": 2.0, "secs": float("inf")}]
    table = spark.createDataFrame(rows, "plan int, secs double, label string")
    sent = spark.createDataFrame([(m,) for m in maps], "features map<string,double>")
    names = ["secs", "label", "plan", "never sent"]
    got = {r.feature: r for r in feature_drift(sent, table, names).collect()}
    stored = {"plan": [r[0] for r in rows], "secs": [r[1] for r in rows], "label": [0] * 900}
    assert [got[n].feature_index for n in names] == [0, 1, 2, 3]
    for name, there in stored.items():
        given = [m[name] for m in maps if name in m]
        assert (got[name].requests, got[name].provided) == (403, len(given))
        assert got[name].request_mean == pytest.approx(sum(given) / len(given))
        assert got[name].table_mean == pytest.approx(sum(there) / 900)
        assert got[name].max_gap == pytest.approx(max(abs(share(given, x) - share(there, x)) for x in given + there))
    assert tuple(got["never sent"])[2:] == (403, 0, None, 0.0, None)


def test_empty_sides(spark):
    table = spark.createDataFrame([], "plan int")
    sent = spark.createDataFrame([({"plan": 3.0},)], "features map<string,double>")
    assert tuple(feature_drift(sent, table, ["plan"]).first()) == (0, "plan", 1, 1, 3.0, None, None)
    assert tuple(feature_drift(sent.limit(0), table, ["plan"]).first()) == (0, "plan", 0, 0, None, None, None)


def test_drift_of_the_stored_requests(spark, sf001):
    rows = requests.request_feature_drift(spark, sf001).collect()
    assert len(rows) == 18 and len({r.requests for r in rows}) == 1
    assert all(r.max_gap is None if r.provided == 0 else 0 <= r.max_gap <= 1 for r in rows)
