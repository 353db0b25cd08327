"""Membership periods and their survival curve against plain loops over the same payments."""

import datetime as dt

import pytest

from lapse.operators.memberships import membership_periods
from lapse.plans import history

CUTOFF = dt.date(2017, 3, 31)
GRACE = dt.timedelta(30)


def periods_of(payments):
    """start, end, auto-renewal, payments, total of each period of one subscriber."""
    found = []
    for p in sorted(payments, key=lambda p: p.transaction_date):
        if p.is_cancel:
            if found and p.transaction_date <= found[-1][1]:
                found[-1][1] = p.membership_expire_date
            continue
        if not found or p.transaction_date - GRACE > found[-1][1]:
            found.append([p.transaction_date, None, p.is_auto_renew, 0, 0])
        found[-1][1] = p.membership_expire_date
        found[-1][3] += 1
        found[-1][4] += p.actual_amount_paid or 0
    return found


@pytest.fixture(scope="module")
def periods(spark, sf001):
    return history.membership_periods(spark, sf001).collect()


def test_periods_match_a_plain_loop(spark, sf001, periods):
    by_subscriber = {}
    for p in history.dedup_transactions(spark, sf001).collect():
        if p.transaction_date <= CUTOFF:
            by_subscriber.setdefault(p.msno, []).append(p)
    want = {(m, k, *period, period[1] <= CUTOFF - GRACE) for m, ps in by_subscriber.items() for k, period in enumerate(periods_of(ps), 1)}
    assert len(periods) == len(want) and {tuple(r) for r in periods} == want
    assert any(r.period_number > 1 for r in periods)


def test_survival_matches_a_plain_loop(spark, sf001, periods):
    lasted = [(r.is_auto_renew, ((r.end_date if r.ended else min(r.end_date, CUTOFF)) - r.start_date).days, r.ended) for r in periods]
    want = {}
    for renews in {x[0] for x in lasted}:
        share = 1.0
        for days in sorted({d for a, d, ended in lasted if a == renews and ended}):
            at_risk = sum(a == renews and d >= days for a, d, _ in lasted)
            ended = sum(a == renews and d == days and e for a, d, e in lasted)
            share *= 1 - ended / at_risk
            want[renews, days] = (at_risk, ended, pytest.approx(share, abs=1e-12))
    got = {(r.is_auto_renew, r.days): (r.at_risk, r.ended, r.survival) for r in history.membership_survival_curve(spark, sf001).collect()}
    assert got == want


def test_cancellations_alone_make_no_period(spark):
    day = dt.date(2017, 1, 5)
    rows = [("a", day, day, 1, 0, None), ("b", day, day, 0, 1, None), ("b", CUTOFF + GRACE, CUTOFF + GRACE, 0, 1, 5)]
    dedup = spark.createDataFrame(rows, "msno string, transaction_date date, membership_expire_date date, is_cancel int, is_auto_renew int, actual_amount_paid int")
    assert [tuple(r) for r in membership_periods(dedup, str(CUTOFF)).collect()] == [("b", 1, day, day, 1, 1, 0, True)]
    assert membership_periods(dedup.limit(0), str(CUTOFF)).count() == 0
