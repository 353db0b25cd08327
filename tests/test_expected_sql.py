"""Each deterministic job equals its DuckDB expected-result SQL on the sf0.01 tables."""

import pytest

from lapse.plans import audit, features, history, panel, prediction_history, requests, scoring, training
from lapse.plans.sql import available, load
from tests.compare import assert_same_rows, duck

MODULES = (features, history, audit, scoring, requests, training, prediction_history, panel)


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", available())
def test_job_matches_sql(spark, sf001, con, name):
    assert_same_rows(job(name)(spark, sf001), con, load(name))
